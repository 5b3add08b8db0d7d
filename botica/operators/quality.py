"""Integrity rules of the schema, run as validation jobs over stored tables.

Parquet tables cannot enforce keys or constraints on write, so each rule is a
job that finds the violating rows: null or repeated primary keys, repeated
national ids, values outside their allowed sets, orphan foreign keys and text
longer than its declared width.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from botica import schemas

# table -> primary key columns
PRIMARY_KEYS = {
    "banks": ["bank_id"],
    "diseases": ["disease_id"],
    "families": ["family_id"],
    "labs": ["lab_id"],
    "products": ["product_id"],
    "product_families": ["family_id", "disease_id", "product_id"],
    "customers": ["customer_id"],
    "bank_accounts": ["account_id"],
    "order_headers": ["order_id"],
    "order_lines": ["line_id"],
}

# (table, column) -> allowed values; case and spaces must match exactly
DOMAINS = {
    ("customers", "standing"): schemas.STANDINGS,
    ("order_headers", "status"): schemas.ORDER_STATUSES,
    ("bank_accounts", "account_type"): schemas.ACCOUNT_TYPES,
}

# (child table, child column, parent table); the parent key is its first column
FOREIGN_KEYS = [
    ("product_families", "family_id", "families"),
    ("product_families", "disease_id", "diseases"),
    ("product_families", "product_id", "products"),
    ("bank_accounts", "customer_id", "customers"),
    ("bank_accounts", "bank_id", "banks"),
    ("order_headers", "customer_id", "customers"),
    ("order_lines", "order_id", "order_headers"),
    ("order_lines", "product_id", "products"),
]

TEXT_WIDTH = 50
LENGTH_CHECKED_TABLES = [
    "labs", "diseases", "families", "products", "banks", "customers", "bank_accounts", "order_headers",
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _key_text(cols: list[str]) -> Column:
    parts = [F.col(c).cast("string") for c in cols]
    if len(parts) == 1:
        return parts[0]
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    return F.when(~any_null, F.concat_ws(",", *parts))


def primary_key_violations(table: str, df: DataFrame) -> DataFrame:
    """Key values held by more than one row, plus one row for null keys."""
    keys = PRIMARY_KEYS[table]
    return (
        df.select(_key_text(keys).alias("key_value"))
        .groupBy("key_value")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("key_value").isNull() | (F.col("row_count") > 1))
        .select(F.lit(table).alias("table_name"), "key_value", "row_count")
    )


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Null and repeated primary keys in every table."""
    return _union([primary_key_violations(t, tables[t]) for t in PRIMARY_KEYS])


def check_unique_national_id(customers: DataFrame) -> DataFrame:
    """National ids, compared as exact text, held by more than one customer; nulls never clash."""
    ids = customers.where(F.col("national_id").isNotNull()).select("national_id", "customer_id")
    repeated = ids.groupBy("national_id").agg(F.count(F.lit(1)).alias("row_count")).where("row_count > 1")
    return (
        ids.join(repeated, "national_id")
        .groupBy("national_id", "row_count")
        .agg(F.array_sort(F.collect_list("customer_id")).alias("customer_ids"))
    )


def domain_violations(table: str, column: str, df: DataFrame) -> DataFrame:
    allowed = DOMAINS[(table, column)]
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*allowed))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "row_count")
    )


def check_domains(tables: dict[str, DataFrame]) -> DataFrame:
    """Values outside the allowed sets, with the number of rows holding each."""
    return _union([domain_violations(t, c, tables[t]) for t, c in DOMAINS])


def orphans(child: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Child rows whose non-null id is missing from the parent's key column."""
    parent_key = parent.select(F.col(parent.columns[0]).alias(column)).distinct()
    return child.where(F.col(column).isNotNull()).join(parent_key, column, "left_anti")


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing parent ids per relationship, with the number of child rows holding each."""
    frames = []
    for child, column, parent in FOREIGN_KEYS:
        frames.append(
            # rows are counted per id first, so an id in many rows meets its parent once
            orphans(tables[child].groupBy(column).agg(F.count(F.lit(1)).alias("row_count")), column, tables[parent])
            .select(
                F.lit(child).alias("child_table"),
                F.lit(column).alias("child_column"),
                F.col(column).alias("orphan_value"),
                "row_count",
            )
        )
    return _union(frames)


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def text_length(column: str) -> Column:
    """Characters of a value after removing trailing spaces."""
    return F.char_length(F.rtrim(F.col(column)))


def check_lengths(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and text column: rows longer than the declared width and the longest length."""
    frames = []
    for table in LENGTH_CHECKED_TABLES:
        df = tables[table]
        cols = text_columns(df)
        if not cols:
            continue
        # one pass per table: count and maximum for every column at once
        aggs = []
        for c in cols:
            too_long = text_length(c) > TEXT_WIDTH
            aggs.append(F.count(F.when(too_long, 1)).alias(f"n_{c}"))
            aggs.append(F.max(F.when(too_long, text_length(c))).alias(f"m_{c}"))
        stats = df.agg(*aggs)
        per_column = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"n_{c}").alias("violating_rows"),
                        F.col(f"m_{c}").alias("max_length"),
                    )
                    for c in cols
                ]
            )
        )
        frames.append(
            stats.select(per_column.alias("s"))
            .select(F.lit(table).alias("table_name"), "s.*")
            .where(F.col("violating_rows") > 0)
        )
    return _union(frames)


def _rows_breaking_own_rules(df: DataFrame, table: str) -> DataFrame:
    """Rows with a value outside its domain or a text that is too long, once per broken rule."""
    rules = [
        ("domain", column, F.col(column).isNotNull() & ~F.col(column).isin(*allowed))
        for (of_table, column), allowed in DOMAINS.items()
        if of_table == table
    ] + [("length", column, text_length(column) > TEXT_WIDTH) for column in text_columns(df)]
    broken = F.array_compact(
        F.array(
            F.lit(None).cast("struct<rule: string, column_name: string>"),
            *[F.when(c, F.struct(F.lit(r).alias("rule"), F.lit(n).alias("column_name"))) for r, n, c in rules],
        )
    )
    return (
        df.withColumn("_broken", broken)
        .where(F.size("_broken") > 0)
        .select(F.to_json(F.struct(*df.columns)).alias("row"), F.explode("_broken").alias("_rule"))
        .select(F.lit(table).alias("table_name"), "_rule.rule", "_rule.column_name", "row")
    )


def violating_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Every violating row with its table, rule and column; the row itself as JSON text."""
    frames = []

    def tag(df: DataFrame, table: str, rule: str, column: str) -> DataFrame:
        return df.select(
            F.lit(table).alias("table_name"),
            F.lit(rule).alias("rule"),
            F.lit(column).alias("column_name"),
            F.to_json(F.struct(*df.columns)).alias("row"),
        )

    for table, keys in PRIMARY_KEYS.items():
        df = tables[table]
        key_text = _key_text(keys)
        repeated = (
            df.select(key_text.alias("_k"))
            .groupBy("_k")
            .agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_k").isNotNull() & (F.col("_n") > 1))
            .select("_k")
        )
        keyed = df.withColumn("_k", key_text)
        bad = keyed.where(F.col("_k").isNull()).unionByName(keyed.join(repeated, "_k", "left_semi")).drop("_k")
        frames.append(tag(bad, table, "primary_key", ",".join(keys)))

    customers = tables["customers"]
    shared = (
        customers.where(F.col("national_id").isNotNull())
        .groupBy("national_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("national_id")
    )
    frames.append(tag(customers.join(shared, "national_id", "left_semi").select(*customers.columns), "customers", "unique", "national_id"))

    for child, column, parent in FOREIGN_KEYS:
        frames.append(tag(orphans(tables[child], column, tables[parent]), child, "foreign_key", column))

    for table in PRIMARY_KEYS:
        frames.append(_rows_breaking_own_rules(tables[table], table))
    return _union(frames)


def validation_summary(violations: DataFrame) -> DataFrame:
    """Violating rows per table, rule and column."""
    return violations.groupBy("table_name", "rule", "column_name").agg(
        F.count(F.lit(1)).alias("violating_rows")
    )


CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, k AS key_value, count(*) AS row_count FROM "
    f"(SELECT {' || \',\' || '.join(f'CAST({c} AS VARCHAR)' for c in keys)} AS k FROM {t}) "
    f"GROUP BY k HAVING k IS NULL OR count(*) > 1"
    for t, keys in PRIMARY_KEYS.items()
)

CHECK_UNIQUE_NATIONAL_ID_SQL = """
SELECT national_id, count(*) AS row_count, list_sort(list(customer_id)) AS customer_ids
FROM customers WHERE national_id IS NOT NULL
GROUP BY national_id HAVING count(*) > 1"""

CHECK_DOMAINS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS row_count FROM {t} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(v) for v in allowed)}) GROUP BY {c}"
    for (t, c), allowed in DOMAINS.items()
)

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS child_table, '{col}' AS child_column, {col} AS orphan_value, count(*) AS row_count "
    f"FROM {child} WHERE {col} IS NOT NULL AND {col} NOT IN "
    f"(SELECT {schemas.TABLES[parent].fields[0].name} FROM {parent} WHERE {schemas.TABLES[parent].fields[0].name} IS NOT NULL) "
    f"GROUP BY {col}"
    for child, col, parent in FOREIGN_KEYS
)


def _length_sql() -> str:
    parts = []
    for t in LENGTH_CHECKED_TABLES:
        for f in schemas.TABLES[t].fields:
            if isinstance(f.dataType, T.StringType):
                n = f"length(rtrim({f.name}, ' '))"
                parts.append(
                    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(*) AS violating_rows, "
                    f"CAST(max({n}) AS INTEGER) AS max_length FROM {t} WHERE {n} > {TEXT_WIDTH} HAVING count(*) > 0"
                )
    return "\nUNION ALL\n".join(parts)


CHECK_LENGTHS_SQL = _length_sql()


def _summary_sql() -> str:
    parts = []
    for t, keys in PRIMARY_KEYS.items():
        k = " || ',' || ".join(f"CAST({c} AS VARCHAR)" for c in keys)
        parts.append(
            f"SELECT '{t}' AS table_name, 'primary_key' AS rule, '{','.join(keys)}' AS column_name, count(*) AS n "
            f"FROM (SELECT {k} AS k, count(*) OVER (PARTITION BY {k}) AS c FROM {t}) WHERE k IS NULL OR c > 1"
        )
    parts.append(
        "SELECT 'customers', 'unique', 'national_id', count(*) FROM (SELECT national_id, count(*) OVER "
        "(PARTITION BY national_id) AS c FROM customers) WHERE national_id IS NOT NULL AND c > 1"
    )
    for (t, c), allowed in DOMAINS.items():
        parts.append(
            f"SELECT '{t}', 'domain', '{c}', count(*) FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN "
            f"({', '.join(repr(v) for v in allowed)})"
        )
    for child, col, parent in FOREIGN_KEYS:
        pk = schemas.TABLES[parent].fields[0].name
        parts.append(
            f"SELECT '{child}', 'foreign_key', '{col}', count(*) FROM {child} WHERE {col} IS NOT NULL AND "
            f"{col} NOT IN (SELECT {pk} FROM {parent} WHERE {pk} IS NOT NULL)"
        )
    for t in PRIMARY_KEYS:
        for f in schemas.TABLES[t].fields:
            if isinstance(f.dataType, T.StringType):
                parts.append(
                    f"SELECT '{t}', 'length', '{f.name}', count(*) FROM {t} "
                    f"WHERE length(rtrim({f.name}, ' ')) > {TEXT_WIDTH}"
                )
    return (
        "SELECT table_name, rule, column_name, n AS violating_rows FROM (\n"
        + "\nUNION ALL\n".join(parts)
        + "\n) WHERE n > 0"
    )


VALIDATION_SUMMARY_SQL = _summary_sql()

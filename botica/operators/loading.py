"""Filling the tables of the schema from raw rows, parents before children.

A raw row is judged by the table's rules in a fixed order and gets the first
outcome that applies: ``primary_key`` (a null key, or a different row with the
same key), ``length``, ``domain``, ``unique``, ``foreign_key``, else
``loaded``. Children are checked against the loaded rows of their parents, so
the lines of a rejected order are rejected too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from botica import schemas
from botica.operators import quality

LOADED = "loaded"
PRIMARY_KEYS = quality.PRIMARY_KEYS | {"product_labs": ["product_id"]}
FOREIGN_KEYS = quality.FOREIGN_KEYS + [
    ("product_labs", "product_id", "products"),
    ("product_labs", "lab_id", "labs"),
]
# Every table comes after the tables it refers to.
LOAD_ORDER = [
    "banks", "diseases", "families", "labs", "products", "customers",
    "product_families", "product_labs", "bank_accounts", "order_headers", "order_lines",
]


def _text_columns(table: str) -> list[str]:
    return [f.name for f in schemas.TABLES[table].fields if isinstance(f.dataType, T.StringType)]


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in conditions], F.lit(False))


def _distinct_with_key_conflicts(table: str, raw: DataFrame) -> DataFrame:
    """Distinct rows, with ``_conflict`` set where another row has the same key."""
    keys = PRIMARY_KEYS[table]
    row = F.struct(*raw.columns)
    conflicts = (
        raw.groupBy(*keys)
        .agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
        .where(~F.col("_lo").eqNullSafe(F.col("_hi")))
        .select(*keys, F.lit(True).alias("_conflict"))
    )
    return raw.join(conflicts, keys, "left").select(*raw.columns, "_conflict").distinct()


def judge_rows(table: str, raw: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Distinct rows of ``raw`` with their ``outcome``; ``parents`` holds the loaded parent rows."""
    columns = schemas.TABLES[table].fieldNames()
    too_long = [quality.text_length(c) > quality.TEXT_WIDTH for c in _text_columns(table)]
    outside = [~F.col(c).isin(*allowed) for (t, c), allowed in quality.DOMAINS.items() if t == table]
    null_key = [F.col(k).isNull() for k in PRIMARY_KEYS[table]]
    judged = _distinct_with_key_conflicts(table, raw.select(*columns)).withColumn(
        "outcome",
        F.when(_any([F.col("_conflict"), *null_key]), F.lit("primary_key"))
        .when(_any(too_long), F.lit("length"))
        .when(_any(outside), F.lit("domain")),
    )
    if table == "customers":
        owners = (
            judged.where(F.col("outcome").isNull() & F.col("national_id").isNotNull())
            .groupBy("national_id")
            .agg(F.min("customer_id").alias("_owner"))
        )
        judged = judged.join(owners, "national_id", "left").withColumn(
            "outcome",
            F.coalesce("outcome", F.when(F.col("customer_id") > F.col("_owner"), F.lit("unique"))),
        )
    for child, column, parent in FOREIGN_KEYS:
        if child != table:
            continue
        known = parents[parent].select(F.col(PRIMARY_KEYS[parent][0]).alias(column), F.lit(True).alias("_known"))
        judged = judged.join(known, column, "left").withColumn(
            "outcome",
            F.coalesce(
                "outcome", F.when(F.col(column).isNotNull() & F.col("_known").isNull(), F.lit("foreign_key"))
            ),
        ).drop("_known")
    return judged.select(*columns, F.coalesce("outcome", F.lit(LOADED)).alias("outcome"))


def _load_sql(table: str) -> str:
    """Two common table expressions that judge one table's rows."""
    keys = ", ".join(PRIMARY_KEYS[table])
    null_key = " OR ".join(f"{k} IS NULL" for k in PRIMARY_KEYS[table])
    long = " OR ".join(f"length(rtrim({c})) > {quality.TEXT_WIDTH}" for c in _text_columns(table)) or "false"
    outside = " OR ".join(
        f"{c} NOT IN ({', '.join(repr(v) for v in allowed)})"
        for (t, c), allowed in quality.DOMAINS.items()
        if t == table
    ) or "false"
    unique = (
        "WHEN national_id IS NOT NULL AND customer_id > min(customer_id) FILTER (r IS NULL) "
        "OVER (PARTITION BY national_id) THEN 'unique'"
        if table == "customers"
        else ""
    )
    orphan = " OR ".join(
        f"({c} IS NOT NULL AND {c} NOT IN "
        f"(SELECT {PRIMARY_KEYS[parent][0]} FROM {parent}_judged WHERE outcome = '{LOADED}'))"
        for child, c, parent in FOREIGN_KEYS
        if child == table
    ) or "false"
    return f"""{table}_rows AS (
  SELECT *, CASE WHEN {null_key} OR count(*) OVER (PARTITION BY {keys}) > 1 THEN 'primary_key'
                 WHEN {long} THEN 'length' WHEN {outside} THEN 'domain' END AS r
  FROM (SELECT DISTINCT * FROM {table})
),
{table}_judged AS MATERIALIZED (
  SELECT *, CASE WHEN r IS NOT NULL THEN r {unique} WHEN {orphan} THEN 'foreign_key' ELSE '{LOADED}' END AS outcome
  FROM {table}_rows
)"""


LOAD_ALL_TABLES_SQL = (
    "WITH " + ",\n".join(_load_sql(t) for t in LOAD_ORDER) + "\n" + "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, outcome, count(*) AS row_count FROM {t}_judged GROUP BY outcome"
        for t in LOAD_ORDER
    )
)

"""Appending a batch of new rows to a stored table under the schema's rules.

Parquet tables enforce no keys or constraints, so a batch is validated before
it is stored: each value is cast to the declared type, then the primary key,
the unique national id, value domains, foreign keys and text widths are
checked. A stored row beats a new row with the same key; within the batch the
row with the lowest ``seq`` wins. Every reason a row fails is listed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from botica import schemas
from botica.operators import loading, quality


def cast_to_schema(batch: DataFrame, schema: T.StructType) -> tuple[DataFrame, list]:
    """The batch cast to the declared types, and a check per column that failed to cast."""
    cols, failures = [], []
    for f in schema.fields:
        raw = F.col(f.name)
        cast = raw.try_cast(f.dataType)
        cols.append(cast.alias(f.name))
        failures.append(F.when(raw.isNotNull() & cast.isNull(), F.lit(f"type:{f.name}")))
    return batch.select(*cols, "seq", *[c.alias(f"_t{i}") for i, c in enumerate(failures)]), failures


def append_rows(
    table: str, stored: DataFrame, batch: DataFrame, parents: dict[str, DataFrame] | None = None
) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejected rows with ``reasons``) of a batch for ``table``.

    ``batch`` carries the table's columns (any type) and a ``seq`` column;
    ``parents`` maps parent table names to their stored rows for the foreign
    key checks of this table.
    """
    schema = schemas.TABLES[table]
    parents = parents or {}
    typed, failures = cast_to_schema(batch, schema)
    keys = loading.PRIMARY_KEYS[table]
    reasons = [F.col(f"_t{i}") for i in range(len(failures))]

    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    reasons.append(F.when(null_key, F.lit("null_key")))
    stored_keys = stored.select(*keys).distinct().withColumn("_stored", F.lit(True))
    first = typed.groupBy(*keys).agg(F.min("seq").alias("_first"))
    checked = typed.join(stored_keys, keys, "left").join(first, keys, "left")
    reasons.append(F.when(F.col("_stored"), F.lit("stored_key")))
    reasons.append(F.when(F.col("seq") > F.col("_first"), F.lit("duplicate_key")))

    if table == "customers":
        taken = stored.where(F.col("national_id").isNotNull()).select("national_id").distinct()
        first_id = typed.where(F.col("national_id").isNotNull()).groupBy("national_id").agg(
            F.min("seq").alias("_first_id")
        )
        checked = (
            checked.join(taken.withColumn("_taken", F.lit(True)), "national_id", "left")
            .join(first_id, "national_id", "left")
        )
        reasons.append(F.when(F.col("_taken") | (F.col("seq") > F.col("_first_id")), F.lit("unique")))

    for (t, column), allowed in quality.DOMAINS.items():
        if t == table:
            reasons.append(
                F.when(F.col(column).isNotNull() & ~F.col(column).isin(*allowed), F.lit(f"domain:{column}"))
            )

    for child, column, parent in loading.FOREIGN_KEYS:
        if child == table and parent in parents:
            parent_df = parents[parent]
            known = parent_df.select(F.col(parent_df.columns[0]).alias(column)).distinct()
            flag = f"_fk_{column}"
            checked = checked.join(known.withColumn(flag, F.lit(True)), column, "left")
            reasons.append(F.when(F.col(column).isNotNull() & F.col(flag).isNull(), F.lit(f"foreign_key:{column}")))

    for f in schema.fields:
        if isinstance(f.dataType, T.StringType):
            reasons.append(F.when(quality.text_length(f.name) > quality.TEXT_WIDTH, F.lit(f"length:{f.name}")))

    listed = checked.withColumn("reasons", F.filter(F.array(*reasons), lambda r: r.isNotNull()))
    cols = schema.fieldNames() + ["seq"]
    accepted = listed.where(F.size("reasons") == 0).select(*cols)
    rejected = listed.where(F.size("reasons") > 0).select(*cols, "reasons")
    return accepted, rejected


def batch_outcomes(accepted: DataFrame, rejected: DataFrame, table: str) -> DataFrame:
    """``seq, table_name, row_id, outcome`` of a judged batch: ``loaded``, or the first rule that a row breaks."""
    row_id = F.col(loading.PRIMARY_KEYS[table][0])
    has = lambda kind: F.exists("reasons", lambda r: r.startswith(kind))
    outcome = (
        F.when(has("type"), "type")
        .when(has("null_key") | has("stored_key") | has("duplicate_key"), "primary_key")
        .when(has("length"), "length")
        .when(has("domain"), "domain")
        .when(has("unique"), "unique")
        .otherwise("foreign_key")
    )
    named = [F.lit(table).alias("table_name"), row_id.alias("row_id")]
    return accepted.select("seq", *named, F.lit(loading.LOADED).alias("outcome")).unionByName(
        rejected.select("seq", *named, outcome.alias("outcome"))
    )


def inserted_batches(changes: DataFrame) -> dict[str, DataFrame]:
    """The rows that a change feed inserts, with their ``seq``, as batches for the tables of orders and lines."""
    inserts = changes.where("op = 'INSERT'")
    rows = lambda table_name, after: inserts.where(F.col("table_name") == table_name).select("seq", f"{after}.*")
    return {
        "order_headers": rows(schemas.TABLE_ORDERS, "order_after"),
        "order_lines": rows(schemas.TABLE_LINES, "line_after"),
    }


APPEND_TABLE_BATCHES_SQL = """
WITH inserts AS (SELECT DISTINCT ON (seq) * FROM change_feed WHERE op = 'INSERT'),
o AS (
  SELECT seq, order_after.*, row_number() OVER (PARTITION BY order_after.order_id ORDER BY seq) AS nth
  FROM inserts WHERE table_name = 'pedido'
),
judged_orders AS (
  SELECT seq, order_id, CASE
    WHEN order_id IS NULL OR nth > 1 OR order_id IN (SELECT order_id FROM order_headers) THEN 'primary_key'
    WHEN length(rtrim(status, ' ')) > 50 THEN 'length'
    WHEN status NOT IN ('DEBE', 'PAGADO') THEN 'domain'
    WHEN customer_id NOT IN (SELECT customer_id FROM customers) THEN 'foreign_key' ELSE 'loaded' END AS outcome
  FROM o
),
known AS (
  SELECT order_id FROM order_headers UNION SELECT order_id FROM judged_orders WHERE outcome = 'loaded'
),
l AS (
  SELECT seq, line_after.*, row_number() OVER (PARTITION BY line_after.line_id ORDER BY seq) AS nth
  FROM inserts WHERE table_name = 'detalle_pedido'
)
SELECT seq, 'order_headers' AS table_name, order_id AS row_id, outcome FROM judged_orders
UNION ALL
SELECT seq, 'order_lines', line_id, CASE
    WHEN line_id IS NULL OR nth > 1 OR line_id IN (SELECT line_id FROM order_lines) THEN 'primary_key'
    WHEN product_id NOT IN (SELECT product_id FROM products) OR order_id NOT IN (SELECT order_id FROM known)
      THEN 'foreign_key' ELSE 'loaded' END
FROM l"""

"""Deleting rows that other tables may refer to.

Nothing cascades: a row is deleted only while no child row holds its id. All
requests are judged against the tables as they stood before any delete.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botica import schemas

# Parent table -> tables whose column of the same name refers to it.
CHILDREN = {
    "banks": ["bank_accounts"],
    "diseases": ["product_families"],
    "families": ["product_families"],
    "labs": ["product_labs"],
    "products": ["product_families", "product_labs", "order_lines"],
    "customers": ["bank_accounts", "order_headers"],
}


def _key(parent: str) -> str:
    return schemas.TABLES[parent].fields[0].name


def _rows_per_id(parent: str, df: DataFrame, requests: DataFrame | None, count: str) -> DataFrame:
    """Rows of ``df`` per id of ``parent``; only requested ids when ``requests`` is given."""
    ids = df.select(F.col(_key(parent)).alias("row_id")).where(F.col("row_id").isNotNull())
    if requests is not None:
        ids = ids.join(requests.where(F.col("table_name") == parent).select("row_id"), "row_id", "left_semi")
    return ids.groupBy("row_id").agg(F.count(F.lit(1)).alias(count)).select(
        F.lit(parent).alias("table_name"), "row_id", count
    )


def judge_deletes(tables: dict[str, DataFrame], requests: DataFrame | None = None) -> DataFrame:
    """One outcome per distinct request (``table_name, row_id``): missing, refused or deleted.

    Without ``requests`` every id of every parent table is requested. Child
    rows are counted per id before they meet the requests, so an id held by a
    large share of the rows costs no more than a rare one.
    """
    union = lambda frames: reduce(DataFrame.unionByName, frames)
    stored = union([_rows_per_id(p, tables[p], requests, "_rows") for p in CHILDREN])
    children = union(
        [_rows_per_id(p, tables[c], requests, "_n") for p, names in CHILDREN.items() for c in names]
    ).groupBy("table_name", "row_id").agg(F.sum("_n").alias("_children"))
    asked = stored if requests is None else requests.select("table_name", "row_id").distinct().join(
        stored, ["table_name", "row_id"], "left"
    )
    found = asked.join(children, ["table_name", "row_id"], "left").withColumn(
        "child_rows", F.coalesce("_children", F.lit(0))
    )
    outcome = (
        F.when(F.col("_rows").isNull(), F.lit("missing"))
        .when(F.col("child_rows") > 0, F.lit("refused"))
        .otherwise(F.lit("deleted"))
    )
    return found.withColumn("outcome", outcome).select(
        "table_name",
        "row_id",
        "outcome",
        "child_rows",
        F.when(F.col("outcome") == "deleted", F.col("_rows")).otherwise(F.lit(0)).alias("rows_removed"),
    )


def without_deleted(parent: str, df: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The rows of a parent table that stay."""
    gone = outcomes.where((F.col("table_name") == parent) & (F.col("outcome") == "deleted"))
    return df.join(gone.select(F.col("row_id").alias(_key(parent))), _key(parent), "left_anti").select(df.columns)


DELETE_PARENT_ROWS_SQL = (
    "WITH stored AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{p}' AS table_name, {_key(p)} AS row_id, count(*) AS n FROM {p} GROUP BY {_key(p)}" for p in CHILDREN
    )
    + "\n), children AS (\n"
    + "\nUNION ALL\n".join(f"SELECT '{p}' AS table_name, {_key(p)} AS row_id FROM {c}" for p in CHILDREN for c in CHILDREN[p])
    + """
), counted AS (
  SELECT s.*, (SELECT count(*) FROM children c WHERE c.table_name = s.table_name AND c.row_id = s.row_id) AS child_rows
  FROM stored s
)
SELECT table_name, row_id, CASE WHEN child_rows > 0 THEN 'refused' ELSE 'deleted' END AS outcome, child_rows,
       CASE WHEN child_rows > 0 THEN 0 ELSE n END AS rows_removed
FROM counted"""
)

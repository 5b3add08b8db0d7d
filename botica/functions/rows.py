"""Row rules for raw tables that may hold copies and conflicting versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_versions(df: DataFrame, key: str) -> DataFrame:
    """One row per key, with ``agrees``: whether all rows of the key are equal.

    This is a single aggregation on the key: the smallest and largest whole row
    per key are equal exactly when all rows of the key are equal. Most keys have
    one row, so rows are dealt out by key first and compared once: comparing them
    before that as well would sort a whole piece of the input in memory and save nothing.
    """
    row = F.struct(*[c for c in df.columns if c != key])
    versions = df.repartition(key).groupBy(key).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return versions.select(key, "_lo.*", F.col("_lo").eqNullSafe(F.col("_hi")).alias("agrees"))


def single_version_rows(df: DataFrame, key: str) -> DataFrame:
    """One row per key whose rows are all equal; keys with differing rows are dropped.

    Exact copies collapse to one row. A key held by two or more different rows
    is a conflict and keeps none of them.
    """
    return row_versions(df, key).where("agrees").drop("agrees")


def conflicting_rows(df: DataFrame, versions: DataFrame, key: str) -> DataFrame:
    """Distinct rows of the keys whose rows differ, by the :func:`row_versions` of df."""
    return df.join(versions.where("NOT agrees").select(key), key, "left_semi").distinct()


def distinct_rows(df: DataFrame, *figures: Column) -> DataFrame:
    """Every different row once, with ``figures`` such as a count over its copies.

    Keeping a whole row per group makes Spark find equal rows by sorting, which takes
    less memory than the hash tables of ``distinct`` when few rows repeat. The result stays
    sorted and dealt out by the first column if ``df`` is dealt out by it.
    """
    key, *others = df.columns
    rows = df.groupBy(*df.columns).agg(F.first(F.struct(*others)).alias("_row"), *figures)
    return rows.select(key, *[F.col("_row")[c].alias(c) for c in others], *rows.columns[len(df.columns) + 1 :])


def marked_versions(df: DataFrame, key: str) -> DataFrame:
    """The different rows of a table with ``agrees``: whether a row is the only one of its key.

    ``df`` must hold no row twice. Both the valid and the conflicting rows can be read from the result.
    """
    return df.withColumn("agrees", F.count(F.lit(1)).over(Window.partitionBy(key)) == 1)


def one_row_per(df: DataFrame, key: str) -> DataFrame:
    """Drop repeated deliveries: one row per key, all columns kept."""
    return df.dropDuplicates([key])


def rows_of_keys_matching(df: DataFrame, key: str, condition) -> DataFrame:
    """All rows of the keys that have at least one row meeting ``condition``.

    Validity of a key depends on all of its rows, so a selective filter on
    another column cannot run before :func:`single_version_rows`; restricting
    to the keys it touches can, and keeps a narrow lookup from resolving the
    whole table.
    """
    keys = df.where(condition).select(key).distinct()
    return df.join(keys, key, "left_semi")

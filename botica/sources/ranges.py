"""Tables kept in folders by ranges of their key, so that a job writes only what changes.

``<table>/id_range=<n>`` holds the rows whose key, divided by ``width``, gives n.
New rows are added as new files. A merge reads and replaces the folders of the keys it
changes and leaves all other files alone. Reads that name keys open only their folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from botica.operators.changes import apply_changes

RANGE = "id_range"
WIDTH = 1_000_000


def range_of(key: str, width: int = WIDTH) -> Column:
    return F.floor(F.col(key) / F.lit(width)).cast("long")


def add_rows(rows: DataFrame, path: str, width: int = WIDTH) -> None:
    """Adds rows to the table at ``path``, which is created if need be; the key is the first column."""
    placed = rows.withColumn(RANGE, range_of(rows.columns[0], width))
    # Rows of one range meet in few tasks, so a folder gets few files; adaptive execution splits large ranges.
    placed.hint("rebalance", RANGE).write.mode("append").partitionBy(RANGE).parquet(path)


def read_rows(
    spark: SparkSession, path: str, schema: T.StructType, keys: DataFrame | None = None, width: int = WIDTH
) -> DataFrame:
    """The rows of a table, with ``keys`` (its key column) only those in the folders of these keys."""
    full = T.StructType([*schema.fields, T.StructField(RANGE, T.LongType())])
    rows = spark.read.schema(full).parquet(path).where(F.col(schema.fieldNames()[0]).isNotNull())
    if keys is not None:
        rows = rows.where(F.col(RANGE).isin(touched_ranges(keys, width)))
    return rows.drop(RANGE)


def touched_ranges(keys: DataFrame, width: int = WIDTH) -> list[int]:
    """The ranges that keys fall into, at most one for each folder."""
    ranges = keys.select(range_of(keys.columns[0], width).alias(RANGE)).where(F.col(RANGE).isNotNull())
    return [r[RANGE] for r in ranges.distinct().collect()]


def merge_changes(spark: SparkSession, path: str, schema: T.StructType, changes: DataFrame, width: int = WIDTH) -> None:
    """Applies changes of one table (see :func:`botica.operators.changes.table_changes`) to the table at ``path``.

    The last change of a key decides. Changes without a key are left out. A folder that loses all its rows keeps one
    without a key, which reads skip, since Spark replaces only folders that are written to. Repeating a
    merge changes nothing, so a job that was cut short can simply run again.
    """
    key = schema.fieldNames()[0]
    changes = changes.where(F.col("_key").isNotNull())
    keys = changes.select(F.col("_key").alias(key)).distinct()
    touched = touched_ranges(keys, width)
    if not touched:
        return
    merged, _ = apply_changes(read_rows(spark, path, schema, keys, width), changes)
    kept = spark.createDataFrame([(r,) for r in touched], f"{RANGE} long")
    empty = kept.select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields), RANGE)
    (
        merged.withColumn(RANGE, range_of(key, width))
        .unionByName(empty)
        .hint("rebalance", RANGE)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(RANGE)
        .parquet(path)
    )

"""Running sums per key that never hold one key's rows in one task.

A plain ``sum over (partition by key order by ...)`` puts every row of a key
in one window partition, so a key with a large share of the rows becomes one
long task. Here the rows are range-partitioned on (key, order), which splits a
large key across partitions; each partition computes its own running sums,
and a key that goes on in the next partition is offset there by the totals of
its earlier pieces. Only the first key of a partition can have earlier pieces,
so there is at most one offset per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _add(a: Column, b: Column) -> Column:
    """a + b with a null side ignored; null only when both are null (as SQL sums)."""
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)


def running_sums(df: DataFrame, key: str, order: list[str], value: str) -> DataFrame:
    """Adds ``running`` (sum of ``value`` up to and including the row, nulls ignored, null
    while all are null), ``previous`` (the same up to the row before) and ``rows_before``
    per ``key``, in ``order``. The order columns must make rows of a key unique.
    Rows without a key are left out.
    """
    sort = [F.col(key)] + [F.col(c) for c in order]
    pieces = (
        df.where(F.col(key).isNotNull())
        .repartitionByRange(*sort)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )
    within = Window.partitionBy("_part", key).orderBy(*order)
    local = (
        pieces.withColumn("_incl", F.sum(value).over(within.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_excl", F.sum(value).over(within.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("_before", F.row_number().over(within) - 1)
    )
    first_keys = pieces.groupBy("_part").agg(F.min(key).alias(key)).select(key).distinct()
    totals = (
        pieces.join(F.broadcast(first_keys), key, "left_semi")
        .groupBy("_part", key)
        .agg(F.sum(value).alias("_piece"), F.count(F.lit(1)).alias("_n"))
    )
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part", key, F.sum("_piece").over(earlier).alias("_off"), F.sum("_n").over(earlier).alias("_off_n")
    ).where("_off_n IS NOT NULL")
    return (
        local.join(F.broadcast(offsets), ["_part", key], "left")
        .withColumn("running", _add(F.col("_off"), F.col("_incl")))
        .withColumn("previous", _add(F.col("_off"), F.col("_excl")))
        .withColumn("rows_before", F.coalesce("_off_n", F.lit(0)) + F.col("_before"))
        .drop("_part", "_incl", "_excl", "_before", "_off", "_off_n")
    )

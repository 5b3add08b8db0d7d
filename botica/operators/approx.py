"""Approximate answers where an estimate is cheaper than the exact result.

Distinct buyers use HyperLogLog sketches merged across partitions. They start
small and grow with the buyers seen, so rarely sold products stay cheap; quantiles use Spark's
Greenwald-Khanna summaries instead of a global sort. Product shares need no
sketch: per-product line counts are combined map-side and are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botica.functions import sql

# Base-2 logarithm of the sketch's registers: a standard error of 0.8%, so an
# estimate off by 5% is a six-sigma event.
SKETCH_SIZE = 14
QUANTILES = [0.5, 0.9, 0.99]
QUANTILE_ACCURACY = 10_000
SHARE_THRESHOLD = 0.01


def approx_distinct_buyers_per_product(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Estimated distinct customers per product, within a few percent of the exact count."""
    buyers = orders.where(F.col("customer_id").isNotNull()).select("order_id", "customer_id")
    return (
        lines.select("order_id", "product_id")
        .join(buyers, "order_id")
        .join(products.select("product_id"), "product_id", "left_semi")
        .groupBy("product_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", SKETCH_SIZE)).cast("double").alias("buyers_estimate"))
    )


def approx_order_total_quantiles(order_totals: DataFrame, quantiles=QUANTILES) -> DataFrame:
    """Approximate quantiles of non-null order totals, one row per quantile."""
    est = order_totals.where(F.col("total").isNotNull()).agg(
        F.percentile_approx(F.col("total").cast("double"), list(quantiles), QUANTILE_ACCURACY).alias("q")
    )
    levels = F.array(*[F.lit(float(q)) for q in quantiles])
    return est.select(F.posexplode("q").alias("i", "total_estimate")).select(
        levels[F.col("i")].alias("quantile"), "total_estimate"
    )


def approx_top_products(lines: DataFrame, threshold: float = SHARE_THRESHOLD) -> DataFrame:
    """Products holding at least ``threshold`` of all lines with a product, with their share."""
    counted = lines.where(F.col("product_id").isNotNull())
    per_product = counted.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    total = per_product.agg(F.sum("_n").alias("t")).first()["t"] or 0
    if total == 0:
        return per_product.where(F.lit(False)).select("product_id", F.lit(0.0).alias("share_estimate"))
    return per_product.where(F.col("_n") >= F.lit(threshold * total)).select(
        "product_id", (F.col("_n") / F.lit(float(total))).alias("share_estimate")
    )


APPROX_TOP_PRODUCTS_SQL = (
    "WITH"
    + sql.VALID_ROWS
    + """,
c AS (SELECT product_id, count(*) AS n FROM valid_lines WHERE product_id IS NOT NULL GROUP BY product_id),
t AS (SELECT sum(n) AS total FROM c)
SELECT c.product_id, CAST(c.n AS DOUBLE) / CAST(t.total AS DOUBLE) AS share_estimate
FROM c, t WHERE c.n >= 0.01 * t.total"""
)

"""Serving order lines from stock, and units sold per laboratory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botica import schemas
from botica.functions.running import running_sums
from botica.operators.changes import table_changes


def new_lines(changes: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Inserted lines that are not stored yet, with the ``seq`` they first came with."""
    inserted = table_changes(changes, schemas.TABLE_LINES).where(
        (F.col("op") == "INSERT") & F.col("after.line_id").isNotNull()
    )
    return (
        inserted.groupBy(F.col("after.line_id").alias("line_id"))
        .agg(F.min_by(F.struct("seq", "after.product_id", "after.quantity"), "seq").alias("_line"))
        .join(order_lines.select("line_id"), "line_id", "left_anti")
        .select("line_id", "_line.*")
    )


def dispense(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units served and short per line, serving each product's lines by ``seq`` while stock lasts.

    A line takes what it asks for or what is left, so the stock after a line is
    the first stock less everything asked so far, and never below 0. That needs
    one running sum per product, which is split across partitions.
    """
    asked = F.greatest(F.coalesce("quantity", F.lit(0)), F.lit(0)).cast("long")
    asking = lines.withColumn("_asked", asked).withColumn(
        # A null product is a group of its own, as text "" is no product id.
        "_product", F.coalesce(F.col("product_id").cast("string"), F.lit(""))
    )
    stock = products.select("product_id", F.greatest("stock", F.lit(0)).cast("long").alias("_stock"))
    served = running_sums(asking, "_product", ["seq", "line_id"], "_asked").join(stock, "product_id", "left")
    first = F.coalesce("_stock", F.lit(0))
    left = F.greatest(first - F.col("running"), F.lit(0))
    before = F.greatest(first - F.coalesce("previous", F.lit(0)), F.lit(0))
    return served.select(
        "line_id",
        "seq",
        "product_id",
        "quantity",
        (before - left).cast("int").alias("units_served"),
        (F.col("_asked") - (before - left)).cast("int").alias("units_short"),
        left.cast("int").alias("stock_left"),
    )


def reduced_stock(products: DataFrame, dispensed: DataFrame) -> DataFrame:
    """Products with the served units taken from their stock."""
    served = dispensed.groupBy("product_id").agg(F.sum("units_served").alias("_served"))
    taken = (F.col("stock") - F.coalesce("_served", F.lit(0))).cast("int")
    return products.join(served, "product_id", "left").select(
        *[taken.alias(c) if c == "stock" else F.col(c) for c in products.columns]
    )


def lab_product_supply(labs: DataFrame, product_labs: DataFrame, lines: DataFrame) -> DataFrame:
    """Products and units sold per laboratory; laboratories without either count 0."""
    sold = lines.groupBy("product_id").agg(F.sum("quantity").alias("_units"))
    supply = (
        product_labs.join(sold, "product_id", "left")
        .groupBy("lab_id")
        .agg(F.count(F.lit(1)).alias("product_count"), F.sum("_units").alias("units_sold"))
    )
    return (
        labs.select("lab_id", F.col("name").alias("lab_name"))
        .join(supply, "lab_id", "left")
        .fillna(0, ["product_count", "units_sold"])
    )


DISPENSE_NEW_LINES_SQL = """
WITH n AS (
  SELECT line_after.line_id AS line_id, seq, line_after.product_id AS product_id, line_after.quantity AS quantity,
         greatest(coalesce(line_after.quantity, 0), 0) AS asked
  FROM (SELECT DISTINCT ON (seq) * FROM change_feed WHERE table_name = 'detalle_pedido' AND op = 'INSERT')
  WHERE line_after.line_id IS NOT NULL AND line_after.line_id NOT IN (SELECT line_id FROM order_lines)
  QUALIFY row_number() OVER (PARTITION BY line_after.line_id ORDER BY seq) = 1
), r AS (
  SELECT n.*, greatest(coalesce(p.stock, 0), 0) AS stock, sum(asked) OVER (PARTITION BY n.product_id ORDER BY seq) AS total
  FROM n LEFT JOIN products p USING (product_id)
), s AS (
  SELECT *, greatest(stock - total, 0) AS remaining, greatest(stock - total + asked, 0) AS earlier FROM r
)
SELECT line_id, seq, product_id, quantity, least(asked, earlier) AS units_served,
       asked - least(asked, earlier) AS units_short, remaining AS stock_left
FROM s"""

LAB_PRODUCT_SUPPLY_SQL = """
WITH valid AS (
  SELECT any_value(product_id) AS product_id, any_value(quantity) AS quantity
  FROM (SELECT DISTINCT * FROM order_lines) GROUP BY line_id HAVING count(*) = 1
)
SELECT l.lab_id, l.name AS lab_name,
       (SELECT count(*) FROM product_labs p WHERE p.lab_id = l.lab_id) AS product_count,
       (SELECT coalesce(sum(quantity), 0) FROM valid v JOIN product_labs p USING (product_id) WHERE p.lab_id = l.lab_id)
         AS units_sold
FROM labs l"""

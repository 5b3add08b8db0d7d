"""When customers will need their medicines again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botica.functions import sql


def expected_refills(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per customer and product bought on two days or more: the usual gap in days and the next day expected.

    Orders and lines are valid ones. Several purchases on one day count once, so a customer has
    no more purchase days of a product than the calendar has days. The usual gap is the median;
    the next purchase is expected that long after the last one, rounded up to a whole day.
    """
    days = (
        lines.where("quantity > 0 AND product_id IS NOT NULL")
        .select("order_id", "product_id")
        .distinct()
        .join(orders.where("customer_id IS NOT NULL AND order_date IS NOT NULL"), "order_id")
        .select("customer_id", "product_id", "order_date")
        .distinct()
    )
    before = F.lag("order_date").over(Window.partitionBy("customer_id", "product_id").orderBy("order_date"))
    found = (
        days.withColumn("gap", F.datediff("order_date", before))
        .groupBy("customer_id", "product_id")
        .agg(
            F.count(F.lit(1)).alias("purchase_days"),
            F.max("order_date").alias("last_on"),
            F.median("gap").alias("usual_gap"),
        )
    )
    next_on = F.date_add("last_on", F.ceil("usual_gap").cast("int"))
    return found.where("purchase_days > 1").withColumn("expected_on", next_on)


EXPECTED_REFILLS_SQL = (
    "WITH"
    + sql.VALID_ROWS
    + """,
days AS (
  SELECT DISTINCT o.customer_id, l.product_id, o.order_date AS d
  FROM valid_lines l JOIN valid_orders o ON o.order_id = l.order_id
  WHERE l.quantity > 0 AND l.product_id IS NOT NULL AND o.customer_id IS NOT NULL AND o.order_date IS NOT NULL
),
gaps AS (SELECT *, d - lag(d) OVER (PARTITION BY customer_id, product_id ORDER BY d) AS gap FROM days)
SELECT customer_id, product_id, count(*) AS purchase_days, max(d) AS last_on, CAST(median(gap) AS DOUBLE) AS usual_gap,
       max(d) + CAST(ceil(median(gap)) AS INTEGER) AS expected_on
FROM gaps GROUP BY ALL HAVING count(*) > 1"""
)

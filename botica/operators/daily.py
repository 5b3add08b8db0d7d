"""Bringing orders up to date after a day's changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botica import schemas
from botica.functions import sql
from botica.operators import credit
from botica.operators.catalog import substitute_out_of_stock
from botica.operators.changes import APPLY_LINE_CHANGES_SQL, APPLY_ORDER_CHANGES_SQL
from botica.operators.pricing import ORDER_COLUMNS, order_line_sums


def substituted_new_lines(lines: DataFrame, products: DataFrame, product_families: DataFrame) -> DataFrame:
    """Lines whose deciding change inserted them take a substitute if their product is out of stock.

    ``lines`` carry that change's ``op`` (see :func:`botica.operators.changes.apply_changes`).
    """
    new = F.col("op").eqNullSafe("INSERT")
    swapped = substitute_out_of_stock(lines.where(new), products, product_families)
    return lines.where(~new).unionByName(swapped.select(*lines.columns)).drop("op")


def totalled_orders(orders: DataFrame, priced_lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with ``given`` (their total before), ``line_count`` and ``installment_count`` (0 without credit).

    The total is the sum of the lines; an order without lines keeps the given one.
    """
    sums = order_line_sums(priced_lines)
    totalled = orders.join(sums, "order_id", "left").select(
        "order_id",
        "customer_id",
        F.when(F.col("_lines").isNotNull(), F.col("_sum")).otherwise(F.col("total")).alias("total"),
        "order_date",
        "status",
        F.coalesce("_lines", F.lit(0)).cast("long").alias("line_count"),
        F.col("total").alias("given"),
    )
    standings = customers.select("customer_id", "standing")
    count = F.when(F.col("total") > credit.CREDIT_THRESHOLD, credit.installment_count(F.col("standing")))
    return totalled.join(standings, "customer_id", "left").select(
        *ORDER_COLUMNS, "line_count", F.coalesce(count, F.lit(0)).cast("int").alias("installment_count"), "given"
    )


def total_changes(orders: DataFrame, actor: str) -> DataFrame:
    """An update of the change feed for every order whose total is no longer the given one."""
    row = lambda total: F.struct("order_id", "customer_id", F.col(total).alias("total"), "order_date", "status")
    nothing = F.lit(None).cast(schemas.ORDER_LINES)
    return orders.where(~F.col("total").eqNullSafe(F.col("given"))).select(
        F.lit(None).cast("long").alias("seq"),
        F.lit(schemas.TABLE_ORDERS).alias("table_name"),
        F.lit("UPDATE").alias("op"),
        row("given").alias("order_before"),
        row("total").alias("order_after"),
        nothing.alias("line_before"),
        nothing.alias("line_after"),
        F.lit(actor).alias("actor"),
        F.current_timestamp().alias("changed_at"),
    )


# The merged tables stand in for the stored ones, so the shared rules apply to them.
PROCESS_ORDER_CHANGES_SQL = (
    "WITH order_headers AS ("
    + APPLY_ORDER_CHANGES_SQL.replace("FROM order_headers", "FROM main.order_headers")
    + """
), merged_lines AS ("""
    + APPLY_LINE_CHANGES_SQL
    + """
), inserted AS (
  SELECT coalesce(line_after.line_id, line_before.line_id) AS line_id FROM change_feed WHERE table_name = 'detalle_pedido'
  GROUP BY 1 HAVING arg_max(op, seq) = 'INSERT'
), family_best AS (
  SELECT l.family_id, min(l.product_id) AS best FROM product_families l JOIN products p ON p.product_id = l.product_id
  WHERE p.stock > 0 GROUP BY l.family_id
), subs AS (
  SELECT p.product_id, min(b.best) AS substitute_id
  FROM products p JOIN product_families l ON l.product_id = p.product_id JOIN family_best b ON b.family_id = l.family_id
  WHERE p.stock = 0 GROUP BY p.product_id
), order_lines AS (
  SELECT m.* REPLACE (CASE WHEN i.line_id IS NULL THEN m.product_id ELSE coalesce(s.substitute_id, m.product_id) END AS product_id)
  FROM merged_lines m LEFT JOIN inserted i ON i.line_id = m.line_id LEFT JOIN subs s ON s.product_id = m.product_id
),"""
    + sql.WITH_ORDER_TOTALS.removeprefix("WITH")
    + """
SELECT o.order_id, o.customer_id, o.total, o.order_date, o.status, coalesce(n, 0) AS line_count,
       CASE WHEN o.total > 1000000 AND c.standing = 'BUEN COMPORTAMIENTO' THEN 4
            WHEN o.total > 1000000 AND c.standing = 'NORMAL' THEN 2 ELSE 0 END AS installment_count
FROM order_totals o LEFT JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN (SELECT order_id, count(*) AS n FROM valid_lines GROUP BY order_id) l ON l.order_id = o.order_id
WHERE o.order_id IS NOT NULL"""
)

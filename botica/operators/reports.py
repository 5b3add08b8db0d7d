"""The pharmacy's business reports: invoices, equivalents, best customer and more."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botica.functions import sql
from botica.functions.text import name_keeping_blanks, name_or_null


def order_invoice(
    orders: DataFrame,
    priced_lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    order_id: int | None = None,
) -> DataFrame:
    """One row per line of an order: customer, product, quantity and priced total.

    Only lines whose order, customer and product exist appear. ``order_id``
    picks one order; ``None`` lists all of them. The customer name reads a
    missing part as empty, so a missing surname leaves a trailing space.
    """
    if order_id is not None:
        orders = orders.where(F.col("order_id") == order_id)
        priced_lines = priced_lines.where(F.col("order_id") == order_id)
    names = customers.select(
        "customer_id", name_keeping_blanks(F.col("first_name"), F.col("last_name")).alias("customer_name")
    )
    return (
        priced_lines.select("line_id", "order_id", "product_id", "quantity", "total")
        .join(orders.select("order_id", "customer_id"), "order_id")
        .join(names, "customer_id")
        .join(products.select("product_id", F.col("name").alias("product_name")), "product_id")
        .select("line_id", "order_id", "customer_name", "product_name", "quantity", "total")
    )


def has_equivalent(products: DataFrame, product_families: DataFrame) -> DataFrame:
    """'SI TIENE' when another product shares one of the product's families, else 'NO TIENE'.

    Counts distinct products per family once, so a large family costs one
    aggregate instead of a self-join.
    """
    links = product_families.select("family_id", "product_id").distinct()
    family_sizes = links.groupBy("family_id").agg(F.count(F.lit(1)).alias("members"))
    shared = (
        links.join(family_sizes, "family_id")
        .where(F.col("members") > 1)
        .select("product_id")
        .distinct()
        .withColumn("_shared", F.lit(True))
    )
    return products.select("product_id", "name").join(shared, "product_id", "left").select(
        "product_id",
        "name",
        F.when(F.col("_shared"), F.lit("SI TIENE")).otherwise(F.lit("NO TIENE")).alias("has_equivalent"),
    )


def order_counts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct orders per stored customer, any status; unknown customers count for nobody."""
    counts = (
        orders.where(F.col("customer_id").isNotNull())
        .select("customer_id", "order_id")
        .distinct()
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )
    return customers.select(
        "customer_id", name_or_null(F.col("first_name"), F.col("last_name")).alias("customer_name")
    ).join(counts, "customer_id")


def top_customer(customers: DataFrame, orders: DataFrame, k: int = 1) -> DataFrame:
    """The k customers with the most orders; ties go to the lower customer id."""
    return (
        order_counts(customers, orders)
        .orderBy(F.desc("order_count"), F.asc("customer_id"))
        .limit(k)
        .select("customer_id", "customer_name", "order_count")
    )


def least_ordered_product(lines: DataFrame, products: DataFrame, k: int = 1) -> DataFrame:
    """The k ordered products with the fewest units; null sums rank last, ties to the lower id."""
    units = lines.groupBy("product_id").agg(F.sum("quantity").alias("quantity"))
    return (
        units.join(products.select("product_id", "name"), "product_id")
        .orderBy(F.asc_nulls_last("quantity"), F.asc("product_id"))
        .limit(k)
        .select("product_id", "name", F.col("quantity").cast("bigint").alias("quantity"))
    )


def customers_without_orders(customers: DataFrame, orders: DataFrame, as_coded: bool = False) -> DataFrame:
    """Stored customers with no order of any status.

    With ``as_coded`` every order without a customer also yields a
    ``(null, null)`` row, as the original outer-join report did.
    """
    result = customers.join(
        orders.where(F.col("customer_id").isNotNull()).select("customer_id").distinct(), "customer_id", "left_anti"
    ).select("customer_id", name_or_null(F.col("first_name"), F.col("last_name")).alias("customer_name"))
    if as_coded:
        orphans = orders.where(F.col("customer_id").isNull()).select(
            F.lit(None).cast("bigint").alias("customer_id"), F.lit(None).cast("string").alias("customer_name")
        )
        result = result.unionByName(orphans)
    return result


READ_ORDER_HEADERS_SQL = "SELECT * FROM order_headers"

READ_ORDER_LINES_SQL = "SELECT * FROM order_lines"

ORDER_INVOICE_SQL = (
    sql.WITH_PRICED_LINES
    + """
SELECT l.line_id, l.order_id, concat(coalesce(c.first_name, ''), ' ', coalesce(c.last_name, '')) AS customer_name,
       p.name AS product_name, l.quantity, l.total
FROM priced_lines l
JOIN valid_orders o ON o.order_id = l.order_id
JOIN customers c ON c.customer_id = o.customer_id
JOIN products p ON p.product_id = l.product_id"""
)

HAS_EQUIVALENT_SQL = """
SELECT p.product_id, p.name,
       CASE WHEN EXISTS (
         SELECT 1 FROM product_families a JOIN product_families b ON a.family_id = b.family_id
         WHERE a.product_id = p.product_id AND b.product_id <> p.product_id
       ) THEN 'SI TIENE' ELSE 'NO TIENE' END AS has_equivalent
FROM products p"""

TOP_CUSTOMER_SQL = """
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
       count(DISTINCT o.order_id) AS order_count
FROM customers c JOIN order_headers o ON o.customer_id = c.customer_id
GROUP BY c.customer_id, c.first_name, c.last_name
ORDER BY order_count DESC, c.customer_id ASC
LIMIT 1"""

LEAST_ORDERED_PRODUCT_SQL = (
    "WITH"
    + sql.VALID_ROWS
    + """
SELECT p.product_id, p.name, CAST(sum(l.quantity) AS BIGINT) AS quantity
FROM valid_lines l JOIN products p ON p.product_id = l.product_id
GROUP BY p.product_id, p.name
ORDER BY quantity ASC NULLS LAST, p.product_id ASC
LIMIT 1"""
)

CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name
FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.customer_id = c.customer_id)"""

"""Report jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botica.functions.rows import rows_of_keys_matching, single_version_rows
from botica.operators import pricing
from botica.operators import reports as ops
from botica.sources.tables import Tables, read_order_headers as _read_orders, read_order_lines as _read_lines


def read_order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored orders exactly as they are, with the declared schema."""
    return _read_orders(spark, data_dir)


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored order lines exactly as they are, with the declared schema."""
    return _read_lines(spark, data_dir)


def order_invoice(spark: SparkSession, data_dir: str, order_id: int | None = None) -> DataFrame:
    """Invoice lines of every order (or one order): customer, product, quantity, total."""
    t = Tables(spark, data_dir)
    if order_id is None:
        orders, lines = t.valid_orders, t.valid_lines
    else:
        # only the rows of this order's line ids are resolved, not the whole table
        wanted = F.col("order_id") == order_id
        orders = single_version_rows(t.order_headers.where(wanted), "order_id")
        lines = single_version_rows(rows_of_keys_matching(t.order_lines, "line_id", wanted), "line_id")
    priced = pricing.price_order_lines(lines, t.rates)
    return ops.order_invoice(orders, priced, t.customers, t.products, order_id)


def has_equivalent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each product has another product in one of its families."""
    t = Tables(spark, data_dir)
    return ops.has_equivalent(t.products, t.product_families)


def top_customer(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The customer with the most orders."""
    t = Tables(spark, data_dir)
    return ops.top_customer(t.customers, t.order_headers, k)


def least_ordered_product(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The ordered product with the fewest units."""
    t = Tables(spark, data_dir)
    return ops.least_ordered_product(t.valid_lines, t.products, k)


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored customers who never placed an order."""
    t = Tables(spark, data_dir)
    return ops.customers_without_orders(t.customers, t.order_headers)

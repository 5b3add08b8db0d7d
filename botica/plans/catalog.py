"""Catalog and stock jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botica.operators import catalog as ops
from botica.operators import stock
from botica.sources.tables import Tables


def substitute_out_of_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with zero-stock products swapped for in-stock equivalents."""
    t = Tables(spark, data_dir)
    lines = t.valid_lines.select("line_id", "order_id", "product_id", "quantity")
    subbed = ops.substitute_out_of_stock(lines, t.products, t.product_families)
    return subbed.select("line_id", "order_id", "requested_product_id", "product_id", "quantity", "outcome")


def substitution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Substituted and unavailable lines per month and requested product."""
    t = Tables(spark, data_dir)
    lines = t.valid_lines.select("line_id", "order_id", "product_id", "quantity")
    subbed = ops.substitute_out_of_stock(lines, t.products, t.product_families)
    return ops.substitution_summary(subbed, t.valid_orders)


def stock_and_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units in store and units sold for every product."""
    t = Tables(spark, data_dir)
    return ops.stock_and_sales(t.products, t.valid_lines)


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with their families, VAT rates and diseases."""
    t = Tables(spark, data_dir)
    return ops.product_catalog(t.products, t.product_families, t.families, t.diseases)


def lab_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each laboratory with its contact people."""
    return ops.lab_directory(Tables(spark, data_dir).labs)


def product_equivalence_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of mutually substitutable products through shared families."""
    t = Tables(spark, data_dir)
    return ops.product_equivalence_classes(t.products, t.product_families)


def lab_product_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per laboratory, through the products bought from it."""
    t = Tables(spark, data_dir)
    return stock.lab_product_supply(t.labs, t.product_labs, t.valid_lines)

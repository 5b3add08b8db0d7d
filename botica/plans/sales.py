"""Sales report jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botica.operators import pricing, refills
from botica.operators import sales as ops
from botica.session import new_work_dir
from botica.sources.tables import Tables


def _priced(t: Tables, with_family: bool = False) -> DataFrame:
    if with_family:
        rates = pricing.product_rates(t.products, t.product_families, t.families, with_family=True)
        return pricing.price_order_lines(t.valid_lines, rates, keep=["family_id"])
    return pricing.price_order_lines(t.valid_lines, t.rates)


def _order_totals(t: Tables) -> DataFrame:
    return pricing.order_totals(t.valid_orders, _priced(t))


def monthly_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end billing: units, value, unpaid value and dates per customer, month and product."""
    t = Tables(spark, data_dir)
    return ops.monthly_purchases(t.valid_orders, _priced(t))


def vat_by_family_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net sales, VAT and gross sales per month and pricing family."""
    t = Tables(spark, data_dir)
    return ops.vat_by_family_month(t.valid_orders, _priced(t, with_family=True))


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase history per customer."""
    t = Tables(spark, data_dir)
    totals = pricing.order_totals(t.valid_orders, _priced(t), with_line_stats=True)
    return ops.customer_order_summary(t.customers, totals)


def top_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products with the most units in each month."""
    t = Tables(spark, data_dir)
    return ops.top_products_by_month(t.valid_orders, t.valid_lines, t.products)


def disease_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and value sold per disease."""
    t = Tables(spark, data_dir)
    return ops.disease_demand(t.valid_lines, t.rates, t.product_families, t.diseases)


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross sales by year, month and family with subtotals and a grand total."""
    t = Tables(spark, data_dir)
    return ops.sales_rollup(t.valid_orders, _priced(t, with_family=True))


def running_customer_debt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running unpaid balance of each customer over their unpaid orders."""
    return ops.running_customer_debt(_order_totals(Tables(spark, data_dir)))


def frequently_bought_together(spark: SparkSession, data_dir: str, min_orders: int = 20) -> DataFrame:
    """Product pairs bought together in many orders."""
    t = Tables(spark, data_dir)
    out = new_work_dir(spark, "frequently_bought_together")
    ops.order_baskets(t.valid_orders, t.valid_lines).write.parquet(f"{out}/baskets")
    return ops.frequently_bought_together(spark.read.parquet(f"{out}/baskets"), min_orders)


def order_status_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and value per month and payment status."""
    return ops.order_status_by_month(_order_totals(Tables(spark, data_dir)))


def expected_refills(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each customer will probably need each medicine again, from the gaps between past purchases."""
    t = Tables(spark, data_dir)
    return refills.expected_refills(t.valid_orders, t.valid_lines)

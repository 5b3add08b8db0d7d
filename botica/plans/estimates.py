"""Approximate and learned estimates over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botica.operators import approx, forecast, pricing
from botica.session import new_work_dir
from botica.sources.tables import Tables


def _order_totals(t: Tables) -> DataFrame:
    return pricing.order_totals(t.valid_orders, pricing.price_order_lines(t.valid_lines, t.rates))


def approx_distinct_buyers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct buyers per product."""
    t = Tables(spark, data_dir)
    return approx.approx_distinct_buyers_per_product(t.valid_lines, t.valid_orders, t.products)


def approx_order_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order totals."""
    return approx.approx_order_total_quantiles(_order_totals(Tables(spark, data_dir)))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products holding at least 1% of all order lines."""
    return approx.approx_top_products(Tables(spark, data_dir).valid_lines)


def standing_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's estimated chance of being in arrears."""
    t = Tables(spark, data_dir)
    out = new_work_dir(spark, "standing_risk_model")
    totals = pricing.order_totals(t.valid_orders, pricing.price_order_lines(t.valid_lines, t.rates), with_line_stats=True)
    forecast.customer_features(t.customers, totals).write.parquet(f"{out}/features")
    return forecast.standing_risk_model(spark.read.parquet(f"{out}/features"))


def _forecasts(spark: SparkSession, t: Tables) -> DataFrame:
    path = f"{new_work_dir(spark, 'product_demand_forecast')}/monthly"
    forecast.monthly_units(t.valid_orders, t.valid_lines).write.parquet(path)
    return forecast.product_demand_forecast(spark.read.parquet(path), t.products)


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's forecast units per product."""
    return _forecasts(spark, Tables(spark, data_dir))


def stock_reorder_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products to reorder: stock below next month's forecast demand."""
    t = Tables(spark, data_dir)
    return forecast.stock_reorder_list(_forecasts(spark, t), t.products)

"""Credit jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botica.functions.rows import single_version_rows
from botica.operators import credit as ops
from botica.operators import history, pricing
from botica.session import new_work_dir
from botica.sources.tables import Tables


def _order_totals(t: Tables) -> DataFrame:
    return pricing.order_totals(t.valid_orders, pricing.price_order_lines(t.valid_lines, t.rates))


def _grants(t: Tables) -> DataFrame:
    return ops.credit_grants(_order_totals(t), t.customers)


def _stored_grants(spark: SparkSession, t: Tables, job: str) -> DataFrame:
    """Grants written once to a fresh work folder and read back.

    Reports that use the grants twice (for installments and for the credits'
    customers) read them from storage instead of recomputing every order
    total for each use.
    """
    out = new_work_dir(spark, job)
    _grants(t).write.parquet(f"{out}/grants")
    return spark.read.parquet(f"{out}/grants")


def grant_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grant credit on large orders and write the credits table; returns it."""
    t = Tables(spark, data_dir)
    out = new_work_dir(spark, "grant_credit")
    ops.grant_credit(_order_totals(t), t.customers).write.parquet(f"{out}/credits")
    return spark.read.parquet(f"{out}/credits")


def installment_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every granted credit into installments and write the installments table."""
    t = Tables(spark, data_dir)
    out = new_work_dir(spark, "installment_schedule")
    ops.installment_schedule(_grants(t)).write.parquet(f"{out}/installments")
    return spark.read.parquet(f"{out}/installments")


def settle_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark installments as paid once their order is, and as unpaid again if it is reopened; writes and returns them."""
    t = Tables(spark, data_dir)
    out = new_work_dir(spark, "settle_installments")
    _grants(t).write.parquet(f"{out}/grants")
    schedule = ops.installment_schedule(spark.read.parquet(f"{out}/grants"))
    payments = history.order_payment_dates(t.changes)
    ops.settled_installments(schedule, t.valid_orders, t.changes, payments).write.parquet(f"{out}/installments")
    return spark.read.parquet(f"{out}/installments")


def issue_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grant credits and schedule installments; write both tables and return one row per installment."""
    t = Tables(spark, data_dir)
    out = new_work_dir(spark, "issue_credits")
    grants = _stored_grants(spark, t, "issue_credits")
    grants.drop("order_date").write.parquet(f"{out}/credits")
    ops.installment_schedule(grants).write.parquet(f"{out}/installments")
    return ops.issue_credits(grants, spark.read.parquet(f"{out}/installments"))


def credit_orders_in_range(
    spark: SparkSession, data_dir: str, start: str = "2020-01-01", end: str = "2020-12-31"
) -> DataFrame:
    """Count and value of credit orders between two order dates."""
    t = Tables(spark, data_dir)
    orders = t.valid_orders.where(F.col("order_date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
    # Only lines of these orders are resolved, priced and summed.
    lines = t.order_lines.select("line_id", "order_id", "product_id", "unit_price", "tax_rate", "quantity", "total")
    ids = lines.join(orders.select("order_id"), "order_id", "left_semi").select("line_id").distinct()
    own = single_version_rows(lines.join(ids, "line_id", "left_semi"), "line_id")
    totals = pricing.order_totals(orders, pricing.price_order_lines(own, t.rates))
    return ops.credit_orders_in_range(ops.credit_grants(totals, t.customers), start, end)


def credit_payment_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bank details and due dates of credit customers, per installment and account."""
    t = Tables(spark, data_dir)
    grants = _stored_grants(spark, t, "credit_payment_details")
    return ops.credit_payment_details(ops.installment_schedule(grants), grants, t.bank_accounts, t.banks)


def credit_exposure_by_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outstanding credit per bank of the credit customers' accounts."""
    t = Tables(spark, data_dir)
    grants = _stored_grants(spark, t, "credit_exposure_by_bank")
    return ops.credit_exposure_by_bank(ops.installment_schedule(grants), grants, t.bank_accounts, t.banks)


def credit_customers_without_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit customers without an account at a known bank."""
    t = Tables(spark, data_dir)
    return ops.credit_customers_without_account(_grants(t), t.bank_accounts, t.banks)


def installments_due_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpaid installments falling due per month."""
    t = Tables(spark, data_dir)
    return ops.installments_due_by_month(ops.installment_schedule(_grants(t)))


def customer_credit_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit report per customer: credits, installments, unpaid amount and due dates."""
    t = Tables(spark, data_dir)
    grants = _stored_grants(spark, t, "customer_credit_position")
    return ops.customer_credit_position(grants, ops.installment_schedule(grants), t.customers)


def monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end statement per customer: unpaid orders and installments falling due, and the amount owed."""
    t = Tables(spark, data_dir)
    return ops.monthly_statement(_order_totals(t), t.customers)

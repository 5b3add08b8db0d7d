"""Validation and customer import jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botica.operators import customers as cust
from botica.operators import quality as ops
from botica.session import new_work_dir
from botica.sources.tables import Tables
from botica.sources.uploads import parse_customer_uploads as _parse


class RejectedLinesError(RuntimeError):
    """Raised by a strict import when any upload line is rejected."""


def _tables(spark: SparkSession, data_dir: str, names) -> dict[str, DataFrame]:
    t = Tables(spark, data_dir)
    return {n: getattr(t, n) for n in names}


_CHECKED = [
    "banks", "diseases", "families", "labs", "products", "product_families",
    "customers", "bank_accounts", "order_headers", "order_lines",
]


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and repeated primary keys in every table."""
    return ops.check_primary_keys(_tables(spark, data_dir, _CHECKED))


def check_unique_national_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """National ids shared by several stored customers."""
    return ops.check_unique_national_id(Tables(spark, data_dir).customers)


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the allowed sets of standing, status and account type."""
    return ops.check_domains(_tables(spark, data_dir, ["customers", "order_headers", "bank_accounts"]))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan ids over the schema's relationships."""
    return ops.check_foreign_keys(_tables(spark, data_dir, _CHECKED))


def check_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text values longer than their declared width."""
    return ops.check_lengths(_tables(spark, data_dir, ops.LENGTH_CHECKED_TABLES))


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every rule; write the violating rows to a quarantine table and count them."""
    violations = ops.violating_rows(_tables(spark, data_dir, _CHECKED))
    out = new_work_dir(spark, "validation_summary")
    violations.write.parquet(f"{out}/quarantine")
    return ops.validation_summary(spark.read.parquet(f"{out}/quarantine"))


def parse_customer_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload lines parsed into the six customer fields, with a reason where they cannot be."""
    return _parse(Tables(spark, data_dir).customer_uploads)


def import_customers(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Parse, validate, number and append uploaded customers.

    Rejected lines go to a quarantine table with their reasons; the new
    customers table (stored rows plus accepted ones) is written to a fresh
    folder. With ``strict`` the load is refused before anything is appended
    when any line is rejected. Returns the accepted customers.
    """
    t = Tables(spark, data_dir)
    parsed = _parse(t.customer_uploads)
    accepted, rejected = cust.import_customers(parsed, t.customers)
    out = new_work_dir(spark, "import_customers")
    rejected.write.parquet(f"{out}/quarantine")
    quarantined = spark.read.parquet(f"{out}/quarantine")
    if strict and not quarantined.isEmpty():
        raise RejectedLinesError(f"rejected upload lines are listed in {out}/quarantine")
    accepted.write.parquet(f"{out}/accepted")
    new_rows = spark.read.parquet(f"{out}/accepted")
    t.customers.unionByName(new_rows).write.parquet(f"{out}/customers")
    return new_rows


def assign_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive ids for new upload lines after the highest stored id."""
    t = Tables(spark, data_dir)
    return cust.assign_customer_ids(_parse(t.customer_uploads), t.customers)


def upload_rejects_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected upload lines per file and reason."""
    t = Tables(spark, data_dir)
    checked = cust.validate_upload_lines(_parse(t.customer_uploads), t.customers)
    return cust.upload_rejects_by_file(checked)


def duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored customers whose national ids match once formatting is ignored."""
    return cust.duplicate_customers(Tables(spark, data_dir).customers)

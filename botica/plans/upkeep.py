"""Jobs that fill and maintain whole tables; each writes new tables to a fresh folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from botica import schemas
from botica.operators import (
    appends,
    audit,
    changes,
    credit,
    customer_changes,
    customers,
    daily,
    deletes,
    loading,
    pricing,
    stock,
)
from botica.session import new_work_dir
from botica.sources.tables import Tables, table_path
from botica.sources.uploads import parse_customer_uploads


def load_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw rows into every table under all its rules; returns row counts per outcome.

    Each table is written once, split by outcome: ``<table>/outcome=loaded``
    is the new table and the other folders are its quarantine, named for the
    reason.
    """
    t = Tables(spark, data_dir)
    out = new_work_dir(spark, "load_all_tables")
    loaded, counts = {}, []
    for name in loading.LOAD_ORDER:
        loading.judge_rows(name, getattr(t, name), loaded).write.partitionBy("outcome").parquet(f"{out}/{name}")
        columns = T.StructType(schemas.TABLES[name].fields + [T.StructField("outcome", T.StringType())])
        judged = spark.read.schema(columns).parquet(f"{out}/{name}")
        loaded[name] = judged.where(F.col("outcome") == loading.LOADED)
        counts.append(
            judged.groupBy("outcome")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "outcome", "row_count")
        )
    return reduce(DataFrame.unionByName, counts)


def append_table_batches(
    spark: SparkSession, data_dir: str, batches: dict[str, DataFrame] | None = None, into: str | None = None
) -> DataFrame:
    """Append batches of new rows to tables chosen by name, parents first; returns one outcome per row.

    A batch has the table's columns and ``seq``; by default the change feed's inserted orders and
    lines are appended. Rows that break a rule go to a quarantine with their reasons. Accepted rows are
    added as new files to the tables in ``into``, a fresh folder unless it is given. No stored row is rewritten.
    """
    t = Tables(spark, data_dir)
    batches = appends.inserted_batches(t.changes) if batches is None else batches
    out = new_work_dir(spark, "append_table_batches")
    loaded, outcomes = {}, []
    for name in sorted(batches, key=loading.LOAD_ORDER.index):
        parents = {p: getattr(t, p) for child, _, p in loading.FOREIGN_KEYS if child == name}
        parents = {p: rows.unionByName(loaded[p]) if p in loaded else rows for p, rows in parents.items()}
        accepted, rejected = appends.append_rows(name, getattr(t, name), batches[name], parents)
        accepted.write.parquet(f"{out}/accepted/{name}")
        rejected.write.parquet(f"{out}/quarantine/{name}")
        accepted, rejected = (spark.read.schema(x.schema).parquet(f"{out}/{kind}/{name}") for kind, x in (("accepted", accepted), ("quarantine", rejected)))
        loaded[name] = accepted.drop("seq")
        outcomes.append(appends.batch_outcomes(accepted, rejected, name))
    for name, rows in loaded.items():
        rows.write.mode("append").parquet(table_path(into or f"{out}/tables", name))
    return reduce(DataFrame.unionByName, outcomes)


def process_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring orders up to date after a day's changes; returns them with their lines and installments counted.

    Merges the change feed, substitutes new lines that are out of stock, prices all lines, totals the orders
    and grants credit. Writes ``orders``, ``order_lines``, ``credits``, ``installments``, ``audit_log`` (all changes and
    the totals this job alters) and, for ids whose rows disagree, ``quarantine``.
    """
    t = Tables(spark, data_dir)
    out = new_work_dir(spark, "process_order_changes")
    orders, _ = changes.apply_order_changes(t.order_headers, t.changes, marked=True)
    lines, _ = changes.apply_line_changes(t.order_lines, t.changes, marked=True)
    valid = {}
    for name, key, merged in (("order_headers", "order_id", orders), ("order_lines", "line_id", lines)):
        merged.where(F.col(key).isNotNull()).write.parquet(f"{out}/merged/{name}")
        merged = spark.read.schema(merged.schema).parquet(f"{out}/merged/{name}")
        merged.where("NOT agrees").drop("agrees", "op").write.parquet(f"{out}/quarantine/{name}")
        valid[name] = merged.where("agrees").drop("agrees")
    current = daily.substituted_new_lines(valid["order_lines"], t.products, t.product_families)
    pricing.price_order_lines(current, t.rates).write.parquet(f"{out}/order_lines")
    priced = spark.read.parquet(f"{out}/order_lines")
    daily.totalled_orders(valid["order_headers"], priced, t.customers).write.parquet(f"{out}/orders")
    done = spark.read.parquet(f"{out}/orders")
    grants = credit.credit_grants(done, t.customers)
    grants.drop("order_date").write.parquet(f"{out}/credits")
    credit.installment_schedule(grants).write.parquet(f"{out}/installments")
    audit.build_audit_log(t.changes).write.parquet(f"{out}/audit_log")
    audit.build_audit_log(daily.total_changes(done, "process_order_changes")).write.mode("append").parquet(f"{out}/audit_log")
    return done.drop("given")


def delete_parent_rows(spark: SparkSession, data_dir: str, requests: DataFrame | None = None) -> DataFrame:
    """Delete catalog and customer rows that nothing refers to; returns one outcome per request.

    ``requests`` holds ``table_name, row_id``; by default every id is requested.
    """
    t = Tables(spark, data_dir)
    names = set(deletes.CHILDREN) | {c for children in deletes.CHILDREN.values() for c in children}
    tables = {name: getattr(t, name) for name in names}
    out = new_work_dir(spark, "delete_parent_rows")
    deletes.judge_deletes(tables, requests).write.parquet(f"{out}/outcome")
    outcomes = spark.read.parquet(f"{out}/outcome")
    for parent in deletes.CHILDREN:
        deletes.without_deleted(parent, tables[parent], outcomes).write.parquet(f"{out}/{parent}")
    return outcomes


def merge_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge customers stored twice under one national id; returns the removed ones.

    Writes customers without the removed rows, and orders and bank accounts
    pointed at the customers that stay.
    """
    t = Tables(spark, data_dir)
    out = new_work_dir(spark, "merge_duplicate_customers")
    found = customer_changes.duplicates_to_remove(t.customers)
    customer_changes.moved_rows(found, t.order_headers, t.bank_accounts).write.parquet(f"{out}/removed")
    removed = spark.read.parquet(f"{out}/removed")
    t.customers.join(removed, "customer_id", "left_anti").write.parquet(f"{out}/customers")
    for name in ("order_headers", "bank_accounts"):
        customer_changes.with_kept_customer(getattr(t, name), removed).write.parquet(f"{out}/{name}")
    return removed


def update_customers_from_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update stored customers from uploaded lines that carry their national id; returns all customers.

    Invalid lines go to a quarantine table with their reasons.
    """
    t = Tables(spark, data_dir)
    out = new_work_dir(spark, "update_customers_from_uploads")
    checked = customers.check_fields(parse_customer_uploads(t.customer_uploads))
    checked.where(F.col("reject_reason").isNotNull()).write.parquet(f"{out}/quarantine")
    valid = checked.where(F.col("reject_reason").isNull())
    customer_changes.update_customers(t.customers, valid).write.parquet(f"{out}/customers")
    return spark.read.parquet(f"{out}/customers")


def dispense_new_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve newly inserted lines from stock in the order they came; writes the reduced stock."""
    t = Tables(spark, data_dir)
    out = new_work_dir(spark, "dispense_new_lines")
    stock.dispense(stock.new_lines(t.changes, t.order_lines), t.products).write.parquet(f"{out}/dispensed")
    dispensed = spark.read.parquet(f"{out}/dispensed")
    stock.reduced_stock(t.products, dispensed).write.parquet(f"{out}/products")
    return dispensed

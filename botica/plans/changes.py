"""Change-feed jobs: audit trail, snapshot merges, deduplication and activity reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botica import schemas
from botica.functions.rows import conflicting_rows, row_versions
from botica.operators import audit
from botica.operators import changes as ops
from botica.operators import history, pricing
from botica.session import new_work_dir
from botica.sources.tables import Tables


def deduplicate_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed with repeated deliveries dropped, one row per seq."""
    return ops.deduplicate_change_feed(Tables(spark, data_dir).change_feed)


def deduplicate_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line id; ids whose rows disagree go to a quarantine table.

    Writes ``order_lines`` (a row per id and whether its rows agree) and
    ``quarantine`` (all distinct rows of conflicting ids) to a fresh folder;
    returns the rows that agree.
    """
    t = Tables(spark, data_dir)
    out = new_work_dir(spark, "deduplicate_order_lines")
    versions = row_versions(t.order_lines, "line_id")
    versions.write.partitionBy("agrees").parquet(f"{out}/order_lines")
    versions = spark.read.schema(versions.schema).parquet(f"{out}/order_lines")
    conflicting_rows(t.order_lines, versions, "line_id").write.parquet(f"{out}/quarantine")
    return versions.where("agrees").drop("agrees")


def build_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One audit table for every order and line change, appended to a fresh audit folder."""
    t = Tables(spark, data_dir)
    out = new_work_dir(spark, "build_audit_log")
    audit.build_audit_log(t.changes).write.mode("append").parquet(f"{out}/audit_log")
    return spark.read.parquet(f"{out}/audit_log")


def audit_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit rows for inserted orders and lines."""
    return audit.audit_inserts(Tables(spark, data_dir).changes)


def audit_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit rows for deleted orders and lines."""
    return audit.audit_deletes(Tables(spark, data_dir).changes)


def audit_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit rows for updated orders and lines, as new-old values."""
    return audit.audit_updates(Tables(spark, data_dir).changes)


def audit_total_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running order total after each stored line, as audit updates."""
    t = Tables(spark, data_dir)
    return audit.audit_total_history(t.valid_orders, pricing.price_order_lines(t.valid_lines, t.rates))


def audit_activity_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes and touched rows per day, table, operation and actor."""
    return audit.audit_activity_by_day(Tables(spark, data_dir).changes)


def _write_snapshot(spark: SparkSession, job: str, snapshot: DataFrame, applied: DataFrame) -> DataFrame:
    out = new_work_dir(spark, job)
    snapshot.write.parquet(f"{out}/snapshot")
    applied.write.parquet(f"{out}/applied_changes")
    return spark.read.parquet(f"{out}/snapshot")


def apply_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the order change feed into a new orders snapshot, written to a fresh folder."""
    t = Tables(spark, data_dir)
    snapshot, applied = ops.apply_order_changes(t.order_headers, t.changes)
    return _write_snapshot(spark, "apply_order_changes", snapshot, applied)


def apply_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the line change feed into a new lines snapshot, written to a fresh folder."""
    t = Tables(spark, data_dir)
    snapshot, applied = ops.apply_line_changes(t.order_lines, t.changes)
    return _write_snapshot(spark, "apply_line_changes", snapshot, applied)


def orders_as_of(spark: SparkSession, data_dir: str, at: str = "2022-06-30 23:59:59.999999") -> DataFrame:
    """The orders table as it stood at a moment, from the snapshot and the change feed."""
    t = Tables(spark, data_dir)
    return ops.orders_as_of(t.order_headers, t.changes, at)


def append_new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feed's inserted orders and append the accepted ones.

    Writes rejected rows with reasons, the new orders table (stored rows plus
    accepted ones) and insert changes for the audit log; returns the accepted
    rows.
    """
    t = Tables(spark, data_dir)
    accepted, rejected = ops.append_new_orders(t.changes, t.order_headers, t.customers)
    out = new_work_dir(spark, "append_new_orders")
    accepted.write.parquet(f"{out}/accepted")
    kept = spark.read.parquet(f"{out}/accepted")
    rejected.write.parquet(f"{out}/rejected")
    t.order_headers.unionByName(kept.drop("seq")).write.parquet(f"{out}/orders")
    inserts = t.changes.join(kept.select("seq"), "seq", "left_semi")
    audit.build_audit_log(inserts).write.parquet(f"{out}/audit_log")
    return kept


def delete_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed's order deletes, refusing orders that still have lines.

    Writes the orders snapshot without deleted rows and the delete changes
    for the audit log; returns one outcome per requested id.
    """
    t = Tables(spark, data_dir)
    outcome, snapshot = ops.delete_orders(t.changes, t.order_headers, t.order_lines)
    out = new_work_dir(spark, "delete_orders")
    outcome.write.parquet(f"{out}/outcome")
    done = spark.read.parquet(f"{out}/outcome")
    snapshot.write.parquet(f"{out}/orders")
    deleted = done.where("outcome = 'deleted'").select("order_id")
    requests = t.changes.where("table_name = 'pedido' AND op = 'DELETE'")
    deletes = requests.join(
        deleted, requests["order_before.order_id"] == deleted["order_id"], "left_semi"
    )
    audit.build_audit_log(deletes).write.parquet(f"{out}/audit_log")
    return done


def payment_events_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders marked paid and reopened per month, from order updates."""
    return ops.payment_events_by_month(Tables(spark, data_dir).changes)


def order_payment_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each paid order was paid, and how many days after its order date."""
    return history.order_payment_dates(Tables(spark, data_dir).changes)


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every order with the time span in which it was valid; writes and returns the history table."""
    t = Tables(spark, data_dir)
    out = new_work_dir(spark, "order_history")
    history.order_history(t.order_headers, t.changes).write.parquet(f"{out}/order_history")
    return spark.read.parquet(f"{out}/order_history")


def audit_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes whose old values contradict the stored row or the change before."""
    t = Tables(spark, data_dir)
    return history.chain_breaks(t.changes, t.order_headers, schemas.TABLE_ORDERS).unionByName(
        history.chain_breaks(t.changes, t.order_lines, schemas.TABLE_LINES)
    )

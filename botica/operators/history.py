"""What the change feed tells about one row over time: payments and gaps in the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botica import schemas
from botica.functions.time import utc_date
from botica.operators.changes import table_changes


def order_payment_dates(changes: DataFrame) -> DataFrame:
    """When each paid order was paid, and how many days after its order date.

    The payment is the order's last update from unpaid to paid. It stands while
    every later change leaves the order paid. One aggregation per order finds
    the payment, the last change that leaves the order unpaid, and the last
    values, so an order with many changes is reduced before the shuffle.
    """
    orders = table_changes(changes, schemas.TABLE_ORDERS).where(F.col("_key").isNotNull())
    paid_after = F.col("op").isin("INSERT", "UPDATE") & F.col("after.status").eqNullSafe(schemas.STATUS_PAID)
    payment = (F.col("op") == "UPDATE") & paid_after & (F.col("before.status") == schemas.STATUS_UNPAID)
    found = orders.groupBy(F.col("_key").alias("order_id")).agg(
        F.max(F.when(payment, F.struct("seq", "changed_at"))).alias("_payment"),
        F.max(F.when(~paid_after, F.col("seq"))).alias("_unpaid"),
        F.max_by("after", "seq").alias("_last"),
    )
    standing = found.where(
        F.col("_payment").isNotNull() & (F.col("_unpaid").isNull() | (F.col("_unpaid") < F.col("_payment.seq")))
    )
    paid_on = utc_date(F.col("_payment.changed_at"))
    return standing.select(
        "order_id",
        F.col("_last.customer_id").alias("customer_id"),
        F.col("_last.order_date").alias("order_date"),
        paid_on.alias("paid_on"),
        F.datediff(paid_on, F.col("_last.order_date")).alias("days_to_pay"),
    )


def order_history(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every order with the time span in which it was valid.

    A version holds from its change (valid_from) until the earliest time stamped on any
    later change of the order (valid_to, null while it still holds). A change that is stamped
    earlier than one before it ends that version at once; versions that were never valid are left
    out. Stored rows are versions without a beginning. So the versions valid at a
    moment are the orders as of that moment.
    """
    own = table_changes(changes, schemas.TABLE_ORDERS).where(F.col("_key").isNotNull())
    later = Window.partitionBy("_key").orderBy("seq").rowsBetween(1, Window.unboundedFollowing)
    changed = (
        own.withColumn("valid_to", F.min("changed_at").over(later))
        .where(F.col("op").isin("INSERT", "UPDATE") & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("changed_at"))))
        .select("after.*", "seq", F.col("changed_at").alias("valid_from"), "valid_to")
    )
    first = own.groupBy(F.col("_key").alias("order_id")).agg(F.min("changed_at").alias("valid_to"))
    stored = orders.distinct().join(first, "order_id", "left").select(
        *orders.columns, F.lit(None).cast("long").alias("seq"), F.lit(None).cast("timestamp").alias("valid_from"), "valid_to"
    )
    return stored.unionByName(changed)


def chain_breaks(changes: DataFrame, stored: DataFrame, table_name: str) -> DataFrame:
    """Changes of one table whose old values fit neither the previous change nor the stored rows.

    A row's first change is compared with all stored rows of its id, a later
    one with the new values of the change before it.
    """
    key = stored.columns[0]
    in_order = Window.partitionBy("_key").orderBy("seq")
    known_after = F.when(F.col("op") != "DELETE", F.col("after"))
    chained = (
        table_changes(changes, table_name)
        .where(F.col("_key").isNotNull())
        .select(
            "seq",
            "op",
            "_key",
            "before",
            F.lag(F.struct(known_after.alias("row"))).over(in_order).alias("_previous"),
        )
    )
    later = chained.where(F.col("_previous").isNotNull()).select(
        "seq", "op", "_key", "before", F.col("_previous.row").alias("_row")
    )
    rows = stored.distinct().select(F.col(key).alias("_key"), F.struct(*stored.columns).alias("_row"))
    first = chained.where(F.col("_previous").isNull()).drop("_previous").join(rows, "_key", "left")
    judged = first.unionByName(later).groupBy("seq", "op", "_key").agg(
        F.max(F.col("before").isNotNull()).alias("_given"),
        F.max(F.col("_row").isNotNull()).alias("_known"),
        F.max(F.col("before").eqNullSafe(F.col("_row"))).alias("_fits"),
    )
    problem = (
        F.when(F.col("_fits"), None)
        .when(~F.col("_known"), F.lit("unknown_row"))
        .when(~F.col("_given"), F.lit("already_exists"))
        .otherwise(F.lit("differs"))
    )
    return judged.select(
        "seq", F.lit(table_name).alias("table_name"), "op", F.col("_key").alias("row_id"), problem.alias("problem")
    ).where(F.col("problem").isNotNull())


ORDER_PAYMENT_DATES_SQL = """
WITH c AS (
  SELECT DISTINCT ON (seq) seq, op, changed_at, order_before AS b, order_after AS a,
         coalesce(order_after.order_id, order_before.order_id) AS id
  FROM change_feed WHERE table_name = 'pedido'
), p AS (
  SELECT id, max(seq) AS seq FROM c
  WHERE op = 'UPDATE' AND b.status = 'DEBE' AND a.status = 'PAGADO' AND id IS NOT NULL GROUP BY id
), latest AS (
  SELECT id, a FROM c QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
)
SELECT p.id AS order_id, latest.a.customer_id, latest.a.order_date, (c.changed_at AT TIME ZONE 'UTC')::DATE AS paid_on,
       (c.changed_at AT TIME ZONE 'UTC')::DATE - latest.a.order_date AS days_to_pay
FROM p JOIN c USING (seq) JOIN latest ON latest.id = p.id
WHERE NOT EXISTS (
  SELECT 1 FROM c n WHERE n.id = p.id AND n.seq > p.seq
    AND NOT (n.op IN ('INSERT', 'UPDATE') AND coalesce(n.a.status = 'PAGADO', false)))"""


def _breaks_sql(prefix: str, table_name: str, stored: str) -> str:
    key = schemas.TABLES[stored].fields[0].name
    same = " AND ".join(f"s.{c} IS NOT DISTINCT FROM b.{c}" for c in schemas.TABLES[stored].fieldNames())
    after = " AND ".join(f"p.{c} IS NOT DISTINCT FROM b.{c}" for c in schemas.TABLES[stored].fieldNames())
    return f"""
SELECT seq, '{table_name}' AS table_name, op, id AS row_id,
       CASE WHEN b IS NOT NULL AND NOT known THEN 'unknown_row'
            WHEN b IS NULL AND known THEN 'already_exists'
            WHEN b IS NOT NULL AND NOT fits THEN 'differs' END AS problem
FROM (
  SELECT seq, op, id, b,
         CASE WHEN n = 1 THEN EXISTS (SELECT 1 FROM {stored} s WHERE s.{key} = id) ELSE p IS NOT NULL END AS known,
         CASE WHEN n = 1 THEN EXISTS (SELECT 1 FROM {stored} s WHERE s.{key} = id AND {same}) ELSE {after} END AS fits
  FROM (
    SELECT *, row_number() OVER w AS n, lag(CASE WHEN op <> 'DELETE' THEN a END) OVER w AS p
    FROM (
      SELECT DISTINCT ON (seq) seq, op, {prefix}_before AS b, {prefix}_after AS a,
             coalesce({prefix}_after.{key}, {prefix}_before.{key}) AS id
      FROM change_feed WHERE table_name = '{table_name}'
    ) WHERE id IS NOT NULL
    WINDOW w AS (PARTITION BY id ORDER BY seq)
  )
) WHERE problem IS NOT NULL"""


AUDIT_CHAIN_BREAKS_SQL = (
    _breaks_sql("order", schemas.TABLE_ORDERS, "order_headers")
    + "\nUNION ALL"
    + _breaks_sql("line", schemas.TABLE_LINES, "order_lines")
)

ORDER_HISTORY_SQL = """
WITH c AS (
  SELECT DISTINCT ON (seq) seq, op, changed_at, order_after AS a, coalesce(order_after.order_id, order_before.order_id) AS id
  FROM change_feed WHERE table_name = 'pedido'
)
SELECT a.*, seq, changed_at AS valid_from, valid_to FROM (
  SELECT *, (SELECT min(n.changed_at) FROM c n WHERE n.id = c.id AND n.seq > c.seq) AS valid_to FROM c
) WHERE op <> 'DELETE' AND id IS NOT NULL AND (valid_to IS NULL OR valid_to > changed_at)
UNION ALL
SELECT *, NULL, NULL, (SELECT min(changed_at) FROM c WHERE id = order_id) FROM (SELECT DISTINCT * FROM order_headers)"""

"""Changes to stored customers: updates from uploaded lines and merging of duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botica.operators.customers import national_key
from botica.sources.uploads import PARSE_CUSTOMER_UPLOADS_SQL

# Fields an upload line can replace; ids never change.
UPDATED_FIELDS = ["first_name", "last_name", "phone", "email", "standing"]


def update_customers(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Customers with the values of the last valid line that carries their national id.

    ``lines`` are valid parsed upload lines; the last one by file name, then
    line number, applies. A null in the line keeps the stored value.
    """
    latest = (
        lines.where(F.col("national_id").isNotNull())
        .groupBy("national_id")
        .agg(F.max_by(F.struct(*UPDATED_FIELDS), F.struct("file_name", "line_no")).alias("_new"))
    )
    return customers.join(latest, "national_id", "left").select(
        *[
            F.coalesce(F.col(f"_new.{c}"), F.col(c)).alias(c) if c in UPDATED_FIELDS else F.col(c)
            for c in customers.columns
        ]
    )


def duplicates_to_remove(customers: DataFrame) -> DataFrame:
    """(customer_id, kept_customer_id) of customers whose national id a lower customer id holds."""
    keyed = customers.select("customer_id", national_key(F.col("national_id")).alias("_key")).where(
        F.col("_key").isNotNull()
    )
    kept = keyed.groupBy("_key").agg(F.min("customer_id").alias("kept_customer_id"))
    return keyed.join(kept, "_key").where("customer_id > kept_customer_id").select("customer_id", "kept_customer_id")


def moved_rows(removed: DataFrame, orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Removed customers with the number of order and account rows that change hands."""
    count = lambda df, name: df.groupBy("customer_id").agg(F.count(F.lit(1)).alias(name))
    return (
        removed.join(count(orders, "orders_moved"), "customer_id", "left")
        .join(count(accounts, "accounts_moved"), "customer_id", "left")
        .fillna(0, ["orders_moved", "accounts_moved"])
        .select("customer_id", "kept_customer_id", "orders_moved", "accounts_moved")
    )


def with_kept_customer(df: DataFrame, removed: DataFrame) -> DataFrame:
    """Rows of a table that refers to customers, pointed at the customers that stay."""
    return df.join(removed.select("customer_id", "kept_customer_id"), "customer_id", "left").select(
        *[F.coalesce("kept_customer_id", c).alias(c) if c == "customer_id" else F.col(c) for c in df.columns]
    )


UPDATE_CUSTOMERS_SQL = (
    "WITH parsed AS (" + PARSE_CUSTOMER_UPLOADS_SQL + """),
latest AS (
  SELECT * FROM parsed
  WHERE reject_reason IS NULL AND national_id IS NOT NULL
    AND greatest(length(national_id), length(first_name), length(last_name), length(phone),
                 length(email), length(standing)) <= 50
    AND (standing IS NULL OR standing IN ('BUEN COMPORTAMIENTO', 'NORMAL', 'EN MORA'))
  QUALIFY row_number() OVER (PARTITION BY national_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT c.customer_id, c.national_id, coalesce(l.first_name, c.first_name), coalesce(l.last_name, c.last_name),
       coalesce(l.phone, c.phone), coalesce(l.email, c.email), coalesce(l.standing, c.standing)
FROM customers c LEFT JOIN latest l USING (national_id)"""
)

MERGE_DUPLICATE_CUSTOMERS_SQL = """
WITH k AS (
  SELECT customer_id, nullif(regexp_replace(replace(national_id, ' ', ''), '^0+', ''), '') AS k FROM customers
), g AS (
  SELECT customer_id, min(customer_id) OVER (PARTITION BY k) AS kept FROM k WHERE k IS NOT NULL
)
SELECT customer_id, kept,
       (SELECT count(*) FROM order_headers o WHERE o.customer_id = g.customer_id) AS orders_moved,
       (SELECT count(*) FROM bank_accounts a WHERE a.customer_id = g.customer_id) AS accounts_moved
FROM g WHERE customer_id > kept"""

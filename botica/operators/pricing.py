"""Pricing of order lines and order totals.

A line is priced from its product's price and the VAT rate of the product's
pricing family, the lowest linked family that exists:
``total = price x (1 + rate) x quantity``, exact in decimals. Supplied prices,
rates and totals are always overwritten. An order's total is the sum of its
priced lines; an order without lines keeps its supplied total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botica import schemas
from botica.functions import sql
from botica.functions.rows import single_version_rows

LINE_COLUMNS = ["line_id", "order_id", "product_id", "unit_price", "tax_rate", "quantity", "total"]
ORDER_COLUMNS = ["order_id", "customer_id", "total", "order_date", "status"]


def product_rates(
    products: DataFrame, product_families: DataFrame, families: DataFrame, with_family: bool = False
) -> DataFrame:
    """One price and one family VAT rate per product with a link to an existing family.

    Link status, disease and repeated links do not matter; the product's own
    rate column is never read. With ``with_family`` the pricing family id is
    kept as well.
    """
    family_ids = families.select("family_id")
    pricing_family = (
        product_families.select("product_id", "family_id")
        .join(family_ids, "family_id", "left_semi")
        .groupBy("product_id")
        .agg(F.min("family_id").alias("family_id"))
    )
    rates = (
        products.select("product_id", "price")
        .join(pricing_family, "product_id")
        .join(families.select("family_id", "tax_rate"), "family_id")
    )
    cols = ["product_id", "price", "tax_rate"] + (["family_id"] if with_family else [])
    return rates.select(*cols)


def line_total(price, rate, quantity):
    """price x (1 + rate) x quantity, exact at six decimals; null if any factor is null."""
    return (price * (F.lit(1) + rate) * quantity).cast(schemas.AMOUNT)


def price_order_lines(lines: DataFrame, rates: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Overwrite each line's unit price, rate and total from the pricing rates.

    One row per input row; a product without a rate gets null price, rate and
    total, and the line is kept. Columns named in ``keep`` (for example the
    pricing ``family_id`` when ``rates`` carries it) are carried along.
    Rates are held in a hash table, as there is one row per product, so that
    the lines need not be sorted to meet them.
    """
    keep = keep or []
    r = rates.select(
        "product_id",
        F.col("price").alias("_price"),
        F.col("tax_rate").alias("_rate"),
        *[c for c in keep if c in rates.columns],
    ).hint("shuffle_hash")
    passthrough = [c for c in lines.columns if c not in LINE_COLUMNS]
    return lines.join(r, "product_id", "left").select(
        "line_id",
        "order_id",
        "product_id",
        F.col("_price").alias("unit_price"),
        F.col("_rate").alias("tax_rate"),
        "quantity",
        line_total(F.col("_price"), F.col("_rate"), F.col("quantity")).alias("total"),
        *passthrough,
        *[c for c in keep if c in rates.columns],
    )


def order_line_sums(priced_lines: DataFrame, units: bool = False) -> DataFrame:
    """Per order: the sum of line totals (null if all are null) and the line count.

    With ``units`` the summed quantity (``_units``, nulls ignored) is added.
    Lines are dealt out by order before they are summed: an order's few lines are
    rarely together before that, so earlier sums would only fill memory.
    """
    aggs = [F.sum("total").cast(schemas.AMOUNT).alias("_sum"), F.count(F.lit(1)).alias("_lines")]
    if units:
        aggs.append(F.sum("quantity").alias("_units"))
    return priced_lines.repartition("order_id").groupBy("order_id").agg(*aggs)


def order_totals(orders: DataFrame, priced_lines: DataFrame, with_line_stats: bool = False) -> DataFrame:
    """Each order's total set to the sum of its priced lines.

    An order with lines gets their sum (null when every line total is null);
    an order without lines keeps its supplied total. Lines of unknown orders
    are ignored. With ``with_line_stats`` each order also carries
    ``line_count`` and ``units`` of its lines (null without lines), from the
    same aggregation, so reports need not read the lines again.
    """
    sums = order_line_sums(priced_lines, units=with_line_stats)
    stats = [F.col("_lines").alias("line_count"), F.col("_units").alias("units")] if with_line_stats else []
    return orders.join(sums, "order_id", "left").select(
        "order_id",
        "customer_id",
        F.when(F.col("_lines").isNotNull(), F.col("_sum")).otherwise(F.col("total")).alias("total"),
        "order_date",
        "status",
        *stats,
    )


def inserted_lines(changes: DataFrame, stored_lines: DataFrame) -> DataFrame:
    """Lines inserted by the change feed: the lowest seq per line id, new ids only."""
    inserts = changes.where(
        (F.col("table_name") == schemas.TABLE_LINES) & (F.col("op") == "INSERT")
    ).select("seq", "line_after.*")
    first = inserts.groupBy("line_id").agg(F.min("seq").alias("seq"))
    batch = inserts.join(first, ["line_id", "seq"], "left_semi").drop("seq")
    return batch.join(stored_lines.select("line_id"), "line_id", "left_anti").select(*LINE_COLUMNS)


def refreshed_orders(orders: DataFrame, lines: DataFrame, new_lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Orders with ``new_total`` recomputed where a batch of new lines touches them.

    ``lines`` are the raw stored lines: only ids with a row in a touched order
    are checked for conflicting rows, priced and summed. ``touched`` marks those
    orders. Other orders carry a null ``new_total``.
    """
    touched = new_lines.select("order_id").distinct().join(orders.select("order_id"), "order_id", "left_semi")
    line_ids = lines.join(touched, "order_id", "left_semi").select("line_id").distinct()
    stored = single_version_rows(lines.select(*LINE_COLUMNS).join(line_ids, "line_id", "left_semi"), "line_id")
    all_lines = stored.unionByName(new_lines.select(*LINE_COLUMNS))
    relevant = all_lines.join(touched, "order_id", "left_semi")
    sums = order_line_sums(price_order_lines(relevant, rates))
    return orders.join(sums, "order_id", "left").select(
        *ORDER_COLUMNS,
        F.col("_sum").alias("new_total"),
        F.col("_lines").isNotNull().alias("touched"),
    )


def refreshed_snapshot(refreshed: DataFrame) -> DataFrame:
    """The orders snapshot from :func:`refreshed_orders`."""
    return refreshed.select(
        "order_id",
        "customer_id",
        F.when(F.col("touched"), F.col("new_total")).otherwise(F.col("total")).alias("total"),
        "order_date",
        "status",
    )


def refreshed_changes(refreshed: DataFrame) -> DataFrame:
    """One update change (``order_before``, ``order_after``) per touched order."""
    return refreshed.where(F.col("touched")).select(
        F.lit("UPDATE").alias("op"),
        F.struct(*ORDER_COLUMNS).alias("order_before"),
        F.struct(
            "order_id", "customer_id", F.col("new_total").alias("total"), "order_date", "status"
        ).alias("order_after"),
    )


def refresh_order_totals(
    orders: DataFrame, lines: DataFrame, new_lines: DataFrame, rates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Recompute totals of the orders a batch of new lines touches, from all their lines.

    Returns the new orders snapshot and one update change per touched order
    (``order_before``, ``order_after``). Other orders keep their totals; only
    the touched orders' lines are aggregated.
    """
    refreshed = refreshed_orders(orders, lines, new_lines, rates)
    return refreshed_snapshot(refreshed), refreshed_changes(refreshed)


def stale_order_totals(orders: DataFrame, priced_lines: DataFrame) -> DataFrame:
    """Orders with lines whose supplied total differs from the sum of their lines."""
    sums = order_line_sums(priced_lines)
    return orders.join(sums, "order_id").where(~F.col("total").eqNullSafe(F.col("_sum"))).select(
        "order_id", F.col("total").alias("supplied_total"), F.col("_sum").alias("computed_total")
    )


def price_drift_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose supplied non-zero unit price differs from the product's current price."""
    current = products.where(F.col("price").isNotNull()).select(
        "product_id", F.col("price").alias("current_price")
    )
    return (
        lines.where(F.col("unit_price").isNotNull() & (F.col("unit_price") != 0))
        .join(current, "product_id")
        .where(F.col("unit_price") != F.col("current_price"))
        .select(
            "line_id",
            "product_id",
            F.col("unit_price").alias("supplied_price"),
            "current_price",
            (F.col("unit_price") - F.col("current_price")).cast("decimal(13,2)").alias("difference"),
        )
    )


PRODUCT_RATES_SQL = "WITH" + sql.RATES + "\nSELECT product_id, price, tax_rate FROM rates"

PRICE_ORDER_LINES_SQL = (
    "WITH" + sql.RATES + """
SELECT l.line_id, l.order_id, l.product_id, r.price AS unit_price, r.tax_rate, l.quantity,
       CAST(r.price * (1 + r.tax_rate) * l.quantity AS DECIMAL(24,6)) AS total
FROM order_lines l LEFT JOIN rates r ON r.product_id = l.product_id"""
)

ORDER_TOTALS_SQL = sql.WITH_ORDER_TOTALS + "SELECT * FROM order_totals"

REFRESH_ORDER_TOTALS_SQL = (
    "WITH" + sql.VALID_ROWS + "," + sql.RATES + """,
batch_all AS (
  SELECT seq, line_after.* FROM change_feed
  WHERE table_name = 'detalle_pedido' AND op = 'INSERT'
),
batch AS (
  SELECT line_id, order_id, product_id, quantity FROM batch_all
  QUALIFY seq = min(seq) OVER (PARTITION BY line_id)
),
new_lines AS (
  SELECT DISTINCT line_id, order_id, product_id, quantity FROM batch
  WHERE line_id NOT IN (SELECT line_id FROM order_lines)
),
touched AS (SELECT DISTINCT order_id FROM new_lines),
all_lines AS (
  SELECT line_id, order_id, product_id, quantity FROM valid_lines
  WHERE order_id IN (SELECT order_id FROM touched)
  UNION ALL SELECT * FROM new_lines
),
sums AS (
  SELECT a.order_id, CAST(sum(CAST(r.price * (1 + r.tax_rate) * a.quantity AS DECIMAL(24,6))) AS DECIMAL(24,6)) AS s
  FROM all_lines a LEFT JOIN rates r ON r.product_id = a.product_id
  GROUP BY a.order_id
)
SELECT o.order_id, o.customer_id,
       CASE WHEN s.order_id IS NULL THEN o.total ELSE s.s END AS total,
       o.order_date, o.status
FROM valid_orders o LEFT JOIN sums s ON s.order_id = o.order_id"""
)

STALE_ORDER_TOTALS_SQL = (
    sql.WITH_PRICED_LINES
    + """
, sums AS (SELECT order_id, CAST(sum(total) AS DECIMAL(24,6)) AS s FROM priced_lines GROUP BY order_id)
SELECT o.order_id, o.total AS supplied_total, s.s AS computed_total
FROM valid_orders o JOIN sums s ON s.order_id = o.order_id
WHERE o.total IS DISTINCT FROM s.s"""
)

PRICE_DRIFT_LINES_SQL = (
    "WITH"
    + sql.VALID_ROWS
    + """
SELECT l.line_id, l.product_id, l.unit_price AS supplied_price, p.price AS current_price,
       CAST(l.unit_price - p.price AS DECIMAL(13,2)) AS difference
FROM valid_lines l JOIN products p ON p.product_id = l.product_id
WHERE l.unit_price IS NOT NULL AND l.unit_price <> 0 AND p.price IS NOT NULL
  AND l.unit_price <> p.price"""
)

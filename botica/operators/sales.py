"""Sales reports over priced lines and recomputed order totals.

Lines are aggregated per order or per product before they meet wider
tables, so joins carry pre-aggregated rows and hot keys (a popular product,
an institutional buyer) are reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botica import schemas
from botica.functions import sql
from botica.functions.rows import distinct_rows
from botica.functions.running import running_sums
from botica.functions.time import month_start
from botica.operators.pricing import line_total


def _dated(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("order_date").isNotNull())


def monthly_purchases(orders: DataFrame, priced_lines: DataFrame) -> DataFrame:
    """Units, value, unpaid value and purchase dates per customer, month end and product."""
    heads = _dated(orders).where(F.col("customer_id").isNotNull()).select(
        "order_id", "customer_id", "order_date", "status"
    )
    unpaid = F.col("status") == schemas.STATUS_UNPAID
    return (
        priced_lines.select("order_id", "product_id", "quantity", "total")
        .join(heads, "order_id")
        .groupBy("customer_id", F.last_day("order_date").alias("month_end"), "product_id")
        .agg(
            F.sum("quantity").cast("bigint").alias("units"),
            F.sum("total").cast(schemas.SUM_AMOUNT).alias("total"),
            F.coalesce(F.sum(F.when(unpaid, F.col("total"))), F.lit(0)).cast(schemas.SUM_AMOUNT).alias("owed"),
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
        )
    )


def vat_by_family_month(orders: DataFrame, priced_lines: DataFrame) -> DataFrame:
    """Net sales, VAT and gross sales per month and pricing family.

    ``priced_lines`` must carry the pricing ``family_id``.
    """
    net = F.col("unit_price") * F.col("quantity")
    vat = F.col("unit_price") * F.col("tax_rate") * F.col("quantity")
    return (
        priced_lines.where(F.col("total").isNotNull())
        .join(_dated(orders).select("order_id", "order_date"), "order_id")
        .groupBy(month_start(F.col("order_date")).alias("month_start"), "family_id")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.sum(net).cast(schemas.SUM_AMOUNT).alias("net"),
            F.sum(vat).cast(schemas.SUM_AMOUNT).alias("vat"),
        )
        .withColumn("gross", (F.col("net") + F.col("vat")).cast(schemas.SUM_AMOUNT))
    )


def customer_order_summary(customers: DataFrame, order_totals: DataFrame) -> DataFrame:
    """Per stored customer: orders, lines, units, amount spent and first and last order dates.

    ``order_totals`` carries each order's ``line_count`` and ``units``
    (:func:`botica.operators.pricing.order_totals` with line stats), so the
    lines are aggregated once, per order, before meeting the customers.
    """
    per_customer = (
        order_totals.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("line_count").alias("line_count"),
            F.sum("units").alias("units"),
            F.sum("total").alias("spent"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
        )
    )
    zero = F.lit(0)
    return customers.select("customer_id").join(per_customer, "customer_id", "left").select(
        "customer_id",
        F.coalesce("order_count", zero).cast("bigint").alias("order_count"),
        F.coalesce("line_count", zero).cast("bigint").alias("line_count"),
        F.coalesce("units", zero).cast("bigint").alias("units"),
        F.coalesce("spent", zero).cast(schemas.SUM_AMOUNT).alias("spent"),
        "first_order",
        "last_order",
    )


TOP_K_SLICES = 64


def top_products_by_month(orders: DataFrame, lines: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the most units per month; ties go to the lower product id.

    Units are summed per month and product first; the ranking window then
    sees one row per product and month.
    """
    monthly = (
        lines.where(F.col("product_id").isNotNull())
        .join(_dated(orders).select("order_id", "order_date"), "order_id")
        .groupBy(month_start(F.col("order_date")).alias("month_start"), "product_id")
        .agg(F.sum("quantity").cast("bigint").alias("units"))
    )
    # top k per month and product slice first, then per month among those
    # candidates: a month with very many products never lands whole in one task
    ranking = [F.desc_nulls_last("units"), F.asc("product_id")]
    sliced = monthly.withColumn("_slice", F.pmod(F.xxhash64("product_id"), F.lit(TOP_K_SLICES)))
    local = sliced.withColumn(
        "_r", F.row_number().over(Window.partitionBy("month_start", "_slice").orderBy(*ranking))
    ).where(F.col("_r") <= k)
    w = Window.partitionBy("month_start").orderBy(*ranking)
    ranked = local.drop("_slice", "_r").withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.join(products.select("product_id", "name"), "product_id", "left").select(
        "month_start", F.col("rank").cast("int").alias("rank"), "product_id", "name", "units"
    )


def disease_demand(
    lines: DataFrame, rates: DataFrame, product_families: DataFrame, diseases: DataFrame
) -> DataFrame:
    """Lines, units and value per disease, through the distinct diseases of each line's product.

    Units are summed per product before they meet its price, which gives the
    same value and keeps a product in many lines out of the join.
    """
    units = lines.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("quantity").alias("_units")
    )
    one_unit = line_total(F.col("price"), F.col("tax_rate"), F.lit(1))
    per_product = units.join(rates.select("product_id", one_unit.alias("_one")), "product_id", "left").withColumn(
        "_value", (F.col("_one") * F.col("_units").cast("decimal(12,0)")).cast(schemas.SUM_AMOUNT)
    )
    product_diseases = product_families.select("product_id", "disease_id").distinct()
    return (
        per_product.join(product_diseases, "product_id")
        .groupBy("disease_id")
        .agg(
            F.sum("_lines").alias("line_count"),
            F.sum("_units").cast("bigint").alias("units"),
            F.sum("_value").cast(schemas.SUM_AMOUNT).alias("value"),
        )
        .join(diseases.select("disease_id", "name"), "disease_id", "left")
        .select("disease_id", "name", "line_count", "units", "value")
    )


def sales_rollup(orders: DataFrame, priced_lines: DataFrame) -> DataFrame:
    """Gross sales and line counts by year, month and pricing family, with subtotals and a grand total."""
    dated = _dated(orders).select("order_id", "order_date")
    facts = priced_lines.where(F.col("total").isNotNull()).join(dated, "order_id").select(
        F.year("order_date").alias("year"), F.month("order_date").alias("month"), "family_id", "total"
    )
    level = F.grouping_id("year", "month", "family_id")
    level_name = F.when(level == 0, "family").when(level == 1, "month").when(level == 3, "year").otherwise("all")
    return (
        facts.rollup("year", "month", "family_id")
        .agg(
            level_name.alias("level"),
            F.count(F.lit(1)).alias("line_count"),
            F.sum("total").cast(schemas.SUM_AMOUNT).alias("gross"),
        )
        .select(
            "level",
            F.col("year").cast("int").alias("year"),
            F.col("month").cast("int").alias("month"),
            "family_id",
            "line_count",
            "gross",
        )
    )


def running_customer_debt(order_totals: DataFrame) -> DataFrame:
    """Each customer's running unpaid balance over their unpaid orders in date order.

    The running sum is split across partitions (see
    :func:`botica.functions.running.running_sums`), so a customer with a large
    share of all orders never fills one task.
    """
    unpaid = order_totals.where(
        (F.col("status") == schemas.STATUS_UNPAID)
        & F.col("customer_id").isNotNull()
        & F.col("order_date").isNotNull()
    ).select("customer_id", "order_id", "order_date", "total")
    return running_sums(unpaid, "customer_id", ["order_date", "order_id"], "total").select(
        "customer_id",
        "order_id",
        "order_date",
        "total",
        F.coalesce(F.col("running"), F.lit(0)).cast(schemas.SUM_AMOUNT).alias("running_owed"),
    )


# At most this many products of one order are paired within one join group.
PAIR_CHUNK = 1024


def order_baskets(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """The set of distinct non-null products of each order, one row per (order, product).

    Order ids are held in a hash table, so that lines are sorted only once, to find repeated products.
    """
    return distinct_rows(
        lines.where(F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .join(orders.select("order_id").hint("shuffle_hash"), "order_id", "left_semi")
    )


def frequently_bought_together(baskets: DataFrame, min_orders: int = 20, chunk: int = PAIR_CHUNK) -> DataFrame:
    """Product pairs found together in at least ``min_orders`` orders.

    ``baskets`` comes from :func:`order_baskets`; store it first, since it is
    read three times. A pair can only reach the threshold if both products do,
    so baskets are first cut to products bought in at least ``min_orders``
    orders, and pairs are formed only among those within each order.

    An order with n such products yields n(n-1)/2 pairs. So that one large
    order does not put all of them into one task, each order's products are
    hashed into ceil(n / chunk) chunks, and the pairs are formed per order
    and pair of chunks (x <= y): the products of chunk x meet those of
    chunk y in their own join group, each pair exactly once. A usual order
    has one chunk and is joined once.

    Pairs are dealt out before they are counted: most are rare, so counting them
    where they are formed would fill memory and save little.
    """
    frequent = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_orders)
    kept = baskets.join(frequent.select("product_id").hint("shuffle_hash"), "product_id", "left_semi")
    size = F.count(F.lit(1)).over(Window.partitionBy("order_id"))
    chunked = (
        kept.where(F.col("order_id").isNotNull())
        .withColumn("_chunks", F.ceil(size / F.lit(chunk)).cast("int"))
        .withColumn("_chunk", F.pmod(F.xxhash64("product_id"), F.col("_chunks")).cast("int"))
    )
    a = chunked.select(
        "order_id",
        F.col("product_id").alias("_a"),
        F.col("_chunk").alias("_x"),
        F.explode(F.sequence(F.col("_chunk"), F.col("_chunks") - 1)).alias("_y"),
    )
    b = chunked.select(
        "order_id",
        F.col("product_id").alias("_b"),
        F.explode(F.sequence(F.lit(0), F.col("_chunk"))).alias("_x"),
        F.col("_chunk").alias("_y"),
    )
    pairs = a.join(b, ["order_id", "_x", "_y"]).where((F.col("_x") < F.col("_y")) | (F.col("_a") < F.col("_b")))
    dealt_out = pairs.select(
        F.least("_a", "_b").alias("product_a"), F.greatest("_a", "_b").alias("product_b")
    ).repartition("product_a", "product_b")
    counted = distinct_rows(dealt_out, F.count(F.lit(1)).alias("order_count"))
    return counted.where(F.col("order_count") >= min_orders)


def order_status_by_month(order_totals: DataFrame) -> DataFrame:
    """Orders and their value per month and stored status."""
    return order_totals.groupBy(month_start(F.col("order_date")).alias("month_start"), "status").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("total").cast(schemas.SUM_AMOUNT).alias("value")
    )


MONTHLY_PURCHASES_SQL = (
    sql.WITH_PRICED_LINES
    + """
SELECT o.customer_id, last_day(o.order_date) AS month_end, l.product_id,
       CAST(sum(l.quantity) AS BIGINT) AS units, CAST(sum(l.total) AS DECIMAL(34,6)) AS total,
       CAST(coalesce(sum(l.total) FILTER (WHERE o.status = 'DEBE'), 0) AS DECIMAL(34,6)) AS owed,
       min(o.order_date) AS first_date, max(o.order_date) AS last_date
FROM priced_lines l JOIN valid_orders o ON o.order_id = l.order_id
WHERE o.customer_id IS NOT NULL AND o.order_date IS NOT NULL
GROUP BY 1, 2, 3"""
)

VAT_BY_FAMILY_MONTH_SQL = (
    sql.WITH_PRICED_LINES
    + """
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month_start, l.family_id, count(*) AS line_count,
       CAST(sum(l.unit_price * l.quantity) AS DECIMAL(34,6)) AS net,
       CAST(sum(l.unit_price * l.tax_rate * l.quantity) AS DECIMAL(34,6)) AS vat,
       CAST(sum(l.unit_price * l.quantity) + sum(l.unit_price * l.tax_rate * l.quantity) AS DECIMAL(34,6)) AS gross
FROM priced_lines l JOIN valid_orders o ON o.order_id = l.order_id
WHERE l.total IS NOT NULL AND o.order_date IS NOT NULL
GROUP BY 1, 2"""
)

CUSTOMER_ORDER_SUMMARY_SQL = (
    sql.WITH_ORDER_TOTALS
    + """,
per_order AS (SELECT order_id, count(*) AS n, sum(quantity) AS u FROM valid_lines GROUP BY order_id)
SELECT c.customer_id, count(o.order_id) AS order_count,
       CAST(coalesce(sum(p.n), 0) AS BIGINT) AS line_count, CAST(coalesce(sum(p.u), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(o.total), 0) AS DECIMAL(34,6)) AS spent,
       min(o.order_date) AS first_order, max(o.order_date) AS last_order
FROM customers c
LEFT JOIN order_totals o ON o.customer_id = c.customer_id
LEFT JOIN per_order p ON p.order_id = o.order_id
GROUP BY c.customer_id"""
)

TOP_PRODUCTS_BY_MONTH_SQL = (
    "WITH"
    + sql.VALID_ROWS
    + """,
monthly AS (
  SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month_start, l.product_id,
         CAST(sum(l.quantity) AS BIGINT) AS units
  FROM valid_lines l JOIN valid_orders o ON o.order_id = l.order_id
  WHERE l.product_id IS NOT NULL AND o.order_date IS NOT NULL
  GROUP BY 1, 2
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY month_start ORDER BY units DESC NULLS LAST, product_id) AS INTEGER) AS rank
  FROM monthly
)
SELECT r.month_start, r.rank, r.product_id, p.name, r.units
FROM ranked r LEFT JOIN products p ON p.product_id = r.product_id
WHERE r.rank <= 10"""
)

DISEASE_DEMAND_SQL = (
    sql.WITH_PRICED_LINES
    + """,
pd AS (SELECT DISTINCT product_id, disease_id FROM product_families)
SELECT pd.disease_id, d.name, count(*) AS line_count, CAST(sum(l.quantity) AS BIGINT) AS units,
       CAST(sum(l.total) AS DECIMAL(34,6)) AS value
FROM priced_lines l JOIN pd ON pd.product_id = l.product_id
LEFT JOIN diseases d ON d.disease_id = pd.disease_id
GROUP BY pd.disease_id, d.name"""
)

SALES_ROLLUP_SQL = (
    sql.WITH_PRICED_LINES
    + """,
facts AS (
  SELECT CAST(year(o.order_date) AS INTEGER) AS year, CAST(month(o.order_date) AS INTEGER) AS month,
         l.family_id, l.total
  FROM priced_lines l JOIN valid_orders o ON o.order_id = l.order_id
  WHERE l.total IS NOT NULL AND o.order_date IS NOT NULL
)
SELECT 'family' AS level, year, month, family_id, count(*) AS line_count, CAST(sum(total) AS DECIMAL(34,6)) AS gross
FROM facts GROUP BY year, month, family_id
UNION ALL
SELECT 'month', year, month, NULL, count(*), CAST(sum(total) AS DECIMAL(34,6)) FROM facts GROUP BY year, month
UNION ALL
SELECT 'year', year, NULL, NULL, count(*), CAST(sum(total) AS DECIMAL(34,6)) FROM facts GROUP BY year
UNION ALL
SELECT 'all', NULL, NULL, NULL, count(*), CAST(sum(total) AS DECIMAL(34,6)) FROM facts"""
)

RUNNING_CUSTOMER_DEBT_SQL = (
    sql.WITH_ORDER_TOTALS
    + """
SELECT customer_id, order_id, order_date, total,
       CAST(coalesce(sum(total) OVER (PARTITION BY customer_id ORDER BY order_date, order_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS DECIMAL(34,6)) AS running_owed
FROM order_totals
WHERE status = 'DEBE' AND customer_id IS NOT NULL AND order_date IS NOT NULL"""
)

FREQUENTLY_BOUGHT_TOGETHER_SQL = (
    "WITH"
    + sql.VALID_ROWS
    + """,
baskets AS (
  SELECT DISTINCT l.order_id, l.product_id FROM valid_lines l
  WHERE l.product_id IS NOT NULL AND l.order_id IN (SELECT order_id FROM valid_orders)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS order_count
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 20"""
)

ORDER_STATUS_BY_MONTH_SQL = (
    sql.WITH_ORDER_TOTALS
    + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, status, count(*) AS order_count,
       CAST(sum(total) AS DECIMAL(34,6)) AS value
FROM order_totals GROUP BY 1, 2"""
)

"""Shared SQL building blocks for the reference queries that test the jobs.

Each job that can state its result in SQL carries that SQL as a module
constant next to its code. These fragments hold the rules many of them share:
valid orders and lines, the pricing rate of a product and priced lines. They
are written for DuckDB over the stored tables registered as views.
"""

# Valid orders and lines: distinct rows whose key has exactly one distinct row.
VALID_ROWS = """
valid_orders AS (
  SELECT * FROM (SELECT DISTINCT * FROM order_headers)
  QUALIFY count(*) OVER (PARTITION BY order_id) = 1
),
valid_lines AS (
  SELECT * FROM (SELECT DISTINCT * FROM order_lines)
  QUALIFY count(*) OVER (PARTITION BY line_id) = 1
)"""

# A product's pricing family is its lowest linked family that exists.
RATES = """
pricing_family AS (
  SELECT pf.product_id, min(pf.family_id) AS family_id
  FROM product_families pf JOIN families f ON f.family_id = pf.family_id
  GROUP BY pf.product_id
),
rates AS (
  SELECT p.product_id, p.price, f.tax_rate, f.family_id
  FROM products p
  JOIN pricing_family k ON k.product_id = p.product_id
  JOIN families f ON f.family_id = k.family_id
)"""

PRICED_LINES = """
priced_lines AS (
  SELECT l.line_id, l.order_id, l.product_id, r.price AS unit_price, r.tax_rate,
         l.quantity,
         CAST(r.price * (1 + r.tax_rate) * l.quantity AS DECIMAL(24,6)) AS total,
         r.family_id
  FROM valid_lines l LEFT JOIN rates r ON r.product_id = l.product_id
)"""

# Valid orders with totals recomputed from their valid priced lines.
ORDER_TOTALS = """
line_sums AS (
  SELECT order_id, sum(total) AS s FROM priced_lines GROUP BY order_id
),
order_totals AS (
  SELECT o.order_id, o.customer_id,
         CASE WHEN ls.order_id IS NULL THEN o.total ELSE CAST(ls.s AS DECIMAL(24,6)) END AS total,
         o.order_date, o.status
  FROM valid_orders o LEFT JOIN line_sums ls ON ls.order_id = o.order_id
)"""

WITH_PRICED_LINES = "WITH" + VALID_ROWS + "," + RATES + "," + PRICED_LINES + "\n"
WITH_ORDER_TOTALS = "WITH" + VALID_ROWS + "," + RATES + "," + PRICED_LINES + "," + ORDER_TOTALS + "\n"

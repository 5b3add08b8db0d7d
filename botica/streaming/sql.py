"""Reference SQL for streaming jobs whose final result has no batch counterpart."""

from botica.functions import sql

STREAM_SUBSTITUTE_AND_PRICE_SQL = (
    "WITH"
    + sql.RATES
    + """,
links AS (SELECT DISTINCT family_id, product_id FROM product_families),
family_best AS (
  SELECT l.family_id, min(l.product_id) AS best FROM links l JOIN products p ON p.product_id = l.product_id
  WHERE p.stock > 0 GROUP BY l.family_id
),
subs AS (
  SELECT z.product_id, (SELECT min(fb.best) FROM links l JOIN family_best fb ON fb.family_id = l.family_id
                        WHERE l.product_id = z.product_id) AS substitute_id
  FROM products z WHERE z.stock = 0
),
substituted AS (
  SELECT l.line_id, l.order_id, l.product_id AS requested_product_id,
         coalesce(s.substitute_id, l.product_id) AS product_id, l.quantity,
         CASE WHEN s.product_id IS NULL THEN 'kept' WHEN s.substitute_id IS NULL THEN 'unavailable'
              ELSE 'substituted' END AS outcome
  FROM order_lines l LEFT JOIN subs s ON s.product_id = l.product_id
)
SELECT s.line_id, s.order_id, s.product_id, r.price AS unit_price, r.tax_rate, s.quantity,
       CAST(r.price * (1 + r.tax_rate) * s.quantity AS DECIMAL(24,6)) AS total,
       s.requested_product_id, s.outcome
FROM substituted s LEFT JOIN rates r ON r.product_id = s.product_id"""
)

STREAM_QUARANTINE_LINES_SQL = """
SELECT line_id, order_id, product_id,
       CASE WHEN order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_headers) THEN 'unknown_order'
            ELSE 'unknown_product' END AS reason
FROM order_lines
WHERE (order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_headers))
   OR (product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products))"""

STREAM_DAILY_SALES_SQL = (
    "WITH"
    + sql.VALID_ROWS
    + ","
    + sql.RATES
    + """
SELECT o.order_date, count(*) AS line_count, CAST(sum(l.quantity) AS BIGINT) AS units,
       CAST(sum(CAST(r.price * (1 + r.tax_rate) * l.quantity AS DECIMAL(24,6))) AS DECIMAL(34,6)) AS gross
FROM order_lines l JOIN valid_orders o ON o.order_id = l.order_id
LEFT JOIN rates r ON r.product_id = l.product_id
WHERE o.order_date IS NOT NULL
GROUP BY o.order_date"""
)

STREAM_CHANGES_PER_HOUR_SQL = """
WITH changes AS (SELECT DISTINCT seq, table_name, op, changed_at FROM change_feed)
SELECT time_bucket(INTERVAL 1 HOUR, timezone('UTC', changed_at)) AS window_start, table_name, op,
       count(*) AS change_count
FROM changes GROUP BY ALL"""

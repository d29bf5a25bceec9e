-- uses: sold_lines
WITH labels (column_name, value) AS (
    SELECT 'order_status', order_status FROM sold_lines
    WHERE order_status IN ('created', 'paid', 'shipped', 'delivered', 'returned', 'cancelled')
    UNION ALL SELECT 'payment_method', payment_method FROM sold_lines
    UNION ALL SELECT 'device_type', device_type FROM sold_lines
    UNION ALL SELECT 'category', category FROM sold_lines
    UNION ALL SELECT 'segment', segment FROM sold_lines
),
counted AS (SELECT column_name, value, count(*) AS n_lines FROM labels WHERE value IS NOT NULL GROUP BY ALL)
SELECT
    *,
    100 * n_lines / sum(n_lines) OVER (PARTITION BY column_name) AS share_pct,
    count(*) OVER (PARTITION BY column_name) AS n_distinct,
    row_number() OVER (PARTITION BY column_name ORDER BY n_lines DESC, value) = 1 AS is_mode
FROM counted

-- uses: sold_lines
WITH labels (product_id, dimension, label) AS (
    SELECT product_id, 'category', category FROM products WHERE category IS NOT NULL
    UNION ALL SELECT product_id, 'size', size FROM products WHERE size IN ('S', 'M', 'L', 'XL')
),
sold AS (
    SELECT
        dimension, label,
        count(*) AS n_lines,
        100 * count(*) FILTER (refund_amount > 0) / count(*) AS refunded_line_pct
    FROM labels
    JOIN sold_lines USING (product_id)
    GROUP BY 1, 2
),
returned AS (SELECT dimension, label, count(*) AS n FROM labels JOIN product_returns USING (product_id) GROUP BY ALL)
SELECT
    dimension, label, n_lines, refunded_line_pct,
    coalesce(n, 0) AS n_return_records,
    coalesce(n, 0) / n_lines AS records_per_line,
    CASE dimension
        WHEN 'size' THEN list_position(['S', 'M', 'L', 'XL'], label)
        ELSE row_number() OVER (PARTITION BY dimension ORDER BY refunded_line_pct DESC, label)
    END::INT AS sort_order
FROM sold
LEFT JOIN returned USING (dimension, label)

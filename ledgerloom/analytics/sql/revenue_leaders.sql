-- uses: sold_lines
WITH totals (dimension, label, amount) AS (
    SELECT 'category', category, sum(net_revenue) FROM sold_lines GROUP BY category
    UNION ALL SELECT 'city', city, sum(net_revenue) FROM sold_lines GROUP BY city
)
SELECT
    dimension,
    (row_number() OVER (PARTITION BY dimension ORDER BY amount DESC, label))::INT AS revenue_rank,
    label,
    amount::DOUBLE AS net_revenue
FROM totals
WHERE label IS NOT NULL
QUALIFY revenue_rank <= 10

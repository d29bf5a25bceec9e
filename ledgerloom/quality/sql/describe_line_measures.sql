-- uses: sold_lines
WITH names (measure) AS (
    SELECT unnest(['quantity', 'unit_price', 'discount_amount', 'line_revenue', 'line_cogs', 'gross_profit'])
),
cells (measure, x) AS (
    SELECT
        unnest(['quantity', 'unit_price', 'discount_amount', 'line_revenue', 'line_cogs', 'gross_profit']),
        unnest([quantity::DOUBLE, unit_price, discount_amount, line_revenue, line_cogs, gross_profit])
    FROM sold_lines
)
SELECT
    measure,
    count(x) AS n_values,
    favg(x) AS mean_value,
    stddev_samp(x) AS std_value,
    min(x) AS min_value,
    quantile_cont(x, 0.25) AS p25,
    quantile_cont(x, 0.5) AS p50,
    quantile_cont(x, 0.75) AS p75,
    max(x) AS max_value
FROM names
LEFT JOIN cells USING (measure)
GROUP BY ALL

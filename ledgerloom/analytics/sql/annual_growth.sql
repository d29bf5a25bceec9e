-- uses: sold_lines
WITH years (basis, region, year_no, revenue) AS (
    SELECT 'ledger', 'All', year(ledger_date)::INT, sum(revenue)::DOUBLE FROM daily_ledger GROUP BY 3
    UNION ALL
    SELECT 'lines', coalesce(region, 'Unknown'), year(order_date)::INT, sum(net_revenue)::DOUBLE
    FROM sold_lines
    WHERE order_date IS NOT NULL
    GROUP BY 2, 3
)
SELECT
    *,
    100 * (revenue / nullif(lag(revenue) OVER (PARTITION BY basis, region ORDER BY year_no), 0) - 1) AS growth_pct
FROM years

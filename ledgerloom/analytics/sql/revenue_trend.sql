-- uses: sold_lines
WITH days AS (
    SELECT store_id, order_date, sum(net_revenue)::DOUBLE AS net_revenue
    FROM sold_lines
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, avg(net_revenue) OVER (PARTITION BY store_id ORDER BY order_date ROWS 29 PRECEDING) AS trailing_mean_30
FROM days

WITH gaps AS (
    SELECT customer_id, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS days
    FROM shop_orders
    WHERE customer_id IS NOT NULL
)
SELECT count(DISTINCT customer_id) AS n_repeat_customers, count(*) AS n_gaps, median(days) AS median_gap_days
FROM gaps
WHERE days IS NOT NULL

-- uses: sold_lines
SELECT
    customer_id,
    ((SELECT max(order_date) FROM sold_lines) - max(order_date))::INT AS recency_days,
    count(DISTINCT order_id) AS frequency,
    sum(net_revenue)::DOUBLE AS monetary
FROM sold_lines
WHERE customer_id IS NOT NULL AND lower(order_status) IN ('delivered', 'shipped', 'returned', 'completed')
GROUP BY customer_id

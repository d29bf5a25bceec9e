WITH ages AS (
    SELECT age_group, count(DISTINCT customer_id) AS n_customers, count(order_id) AS n_orders
    FROM shop_customers
    LEFT JOIN shop_orders USING (customer_id)
    WHERE age_group IS NOT NULL
    GROUP BY age_group
)
SELECT
    *,
    n_orders / n_customers AS orders_per_customer,
    row_number() OVER (ORDER BY n_orders / n_customers DESC, age_group) = 1 AS is_highest
FROM ages

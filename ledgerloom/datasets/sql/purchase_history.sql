-- uses: sold_lines
WITH past AS (
    SELECT
        customer_id,
        (DATE '2021-12-31' - max(order_date))::INT AS recency_days,
        count(DISTINCT order_id) AS frequency,
        sum(line_revenue)::DOUBLE AS monetary,
        avg(line_revenue) AS avg_line_value
    FROM sold_lines
    WHERE order_date <= DATE '2021-12-31' AND customer_id IS NOT NULL
    GROUP BY customer_id
),
later AS (
    SELECT customer_id, sum(line_revenue)::DOUBLE AS spend
    FROM sold_lines
    WHERE order_date > DATE '2021-12-31'
    GROUP BY customer_id
)
SELECT
    past.*,
    (
        SELECT count(DISTINCT order_id)
        FROM shop_orders o
        JOIN product_returns USING (order_id)
        WHERE o.customer_id = past.customer_id AND greatest(order_date, return_date) <= DATE '2021-12-31'
    ) AS total_return_orders,
    if(recency_days > 365, 'train', 'test') AS split_name,
    (spend IS NOT NULL)::INT AS bought_later,
    coalesce(spend, 0) AS later_spend,
    age_group, gender, acquisition_channel, z.region
FROM past
LEFT JOIN later USING (customer_id)
LEFT JOIN shop_customers c USING (customer_id)
LEFT JOIN (SELECT DISTINCT * FROM zip_areas) z ON z.zip = c.zip

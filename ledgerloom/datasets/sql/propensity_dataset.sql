-- uses: purchase_history
WITH ratings AS (
    SELECT r.customer_id, avg(rating) AS rating
    FROM reviews r
    JOIN shop_orders USING (order_id)
    WHERE greatest(review_date, order_date) <= DATE '2021-12-31'
    GROUP BY ALL
)
SELECT
    customer_id, recency_days, frequency, monetary, avg_line_value,
    coalesce(rating, median(rating) OVER ()) AS avg_review_rating,
    total_return_orders,
    round_even(10000 * total_return_orders / frequency, 0) / 10000 AS return_rate,
    if(region IS NULL, NULL, avg(monetary) OVER (PARTITION BY region)) AS region_enc,
    if(acquisition_channel IS NULL, NULL, avg(monetary) OVER (PARTITION BY acquisition_channel))
        AS acquisition_channel_enc,
    age_group IS NOT DISTINCT FROM '25-34' AS age_25_34,
    age_group IS NOT DISTINCT FROM '35-44' AS age_35_44,
    age_group IS NOT DISTINCT FROM '45-54' AS age_45_54,
    age_group IS NOT DISTINCT FROM '55+' AS age_55_plus,
    gender IS NOT DISTINCT FROM 'Male' AS gender_male,
    gender IS NOT DISTINCT FROM 'Non-binary' AS gender_non_binary,
    bought_later,
    later_spend
FROM purchase_history
LEFT JOIN ratings USING (customer_id)

-- uses: deliveries
WITH speeds AS (
    SELECT
        CASE WHEN days <= 4 THEN 'on_time' WHEN days <= 9 THEN 'late' ELSE 'very_late' END AS speed,
        count(*) AS n_orders,
        100 * count(*) / (SELECT count(*) FROM deliveries) AS order_share_pct,
        favg(rating) AS avg_rating,
        100 * count(*) FILTER (returned) / count(*) AS return_rate_pct
    FROM deliveries
    GROUP BY 1
)
SELECT
    *,
    (SELECT avg_rating FROM speeds WHERE speed = 'on_time') - avg_rating AS rating_drop,
    return_rate_pct - (SELECT return_rate_pct FROM speeds WHERE speed = 'on_time') AS return_increase
FROM speeds

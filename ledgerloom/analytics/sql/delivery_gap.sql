-- uses: deliveries
WITH transits AS (
    SELECT coalesce(region, 'Unknown') AS region, days
    FROM deliveries
    WHERE days <= 30 AND order_id IN (SELECT order_id FROM order_items)
),
boxes AS (
    SELECT
        region,
        count(*) AS n_orders,
        quantile_cont(days, 0.25) AS q1_days,
        quantile_cont(days, 0.5) AS median_days,
        quantile_cont(days, 0.75) AS q3_days
    FROM transits
    GROUP BY region
)
SELECT
    region, n_orders, q1_days, median_days, q3_days,
    min(days) FILTER (days >= q1_days - 1.5 * (q3_days - q1_days))::INT AS whisker_low,
    max(days) FILTER (days <= q3_days + 1.5 * (q3_days - q1_days))::INT AS whisker_high,
    (SELECT quantile_cont(days, 0.5) FROM transits) AS overall_median_days
FROM boxes
JOIN transits USING (region)
GROUP BY 1, 2, 3, 4, 5

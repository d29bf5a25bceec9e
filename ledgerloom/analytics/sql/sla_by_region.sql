-- uses: deliveries
WITH regions AS (
    SELECT
        region,
        count(*) AS n_orders,
        avg(days) AS avg_days,
        favg(rating) AS avg_rating,
        100 * count(*) FILTER (days >= 5) / count(*) AS violation_pct
    FROM deliveries
    WHERE region IS NOT NULL
    GROUP BY region
)
SELECT
    *,
    CASE WHEN violation_pct > 25 THEN 'high' WHEN violation_pct > 15 THEN 'medium' ELSE 'low' END AS band,
    row_number() OVER (ORDER BY violation_pct DESC, region) = 1 AS is_worst
FROM regions

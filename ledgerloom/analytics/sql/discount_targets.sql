-- uses: sold_lines
WITH segments AS (
    SELECT
        age_group,
        coalesce(region, 'Unknown') AS region,
        sum(net_revenue)::DOUBLE AS net_revenue,
        count(promo_id) / count(*) AS promo_rate,
        avg(line_revenue) AS avg_line_revenue,
        count(promo_id) / count(*) / nullif(avg(line_revenue), 0) AS target_score
    FROM sold_lines
    WHERE age_group IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    *,
    (row_number() OVER by_score)::INT AS target_rank,
    row_number() OVER by_score <= 5 AS is_target,
    promo_rate > median(promo_rate) OVER () AS high_promo,
    avg_line_revenue > median(avg_line_revenue) OVER () AS high_spend
FROM segments
WINDOW by_score AS (ORDER BY target_score DESC NULLS LAST, age_group, region)

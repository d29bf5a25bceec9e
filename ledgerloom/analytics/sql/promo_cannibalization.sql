-- uses: sold_lines
WITH means AS (
    SELECT
        category,
        coalesce(avg(net_revenue) FILTER (promo_id IS NULL), 0) AS avg_revenue_plain,
        coalesce(avg(net_revenue) FILTER (promo_id IS NOT NULL), 0) AS avg_revenue_promo,
        coalesce(avg(gross_profit) FILTER (promo_id IS NULL), 0) AS avg_profit_plain,
        coalesce(avg(gross_profit) FILTER (promo_id IS NOT NULL), 0) AS avg_profit_promo,
        coalesce(sum(quantity) FILTER (promo_id IS NULL), 0)::BIGINT AS units_plain,
        coalesce(sum(quantity) FILTER (promo_id IS NOT NULL), 0)::BIGINT AS units_promo
    FROM sold_lines
    WHERE category IS NOT NULL
    GROUP BY category
)
SELECT
    *,
    100 * (avg_revenue_promo - avg_revenue_plain) / nullif(avg_revenue_plain, 0) AS revenue_lift_pct,
    100 * (avg_profit_plain - avg_profit_promo) / nullif(avg_profit_plain, 0) AS margin_erosion_pct
FROM means

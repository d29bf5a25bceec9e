-- uses: promo_cannibalization, delivery_gap, zombie_products, free_shipping_threshold, category_gmroi, discount_targets
SELECT
    'best_promo_lift' AS finding,
    first(category ORDER BY revenue_lift_pct DESC, category) AS subject,
    max(revenue_lift_pct) AS value
FROM promo_cannibalization
WHERE revenue_lift_pct IS NOT NULL
UNION ALL SELECT 'slowest_region', first(region ORDER BY median_days DESC, region),
    max(median_days - overall_median_days) FROM delivery_gap
UNION ALL SELECT 'zombie_products', NULL, count(*) FILTER (is_zombie) FROM zombie_products
UNION ALL SELECT 'free_shipping', NULL, threshold FROM free_shipping_threshold
UNION ALL SELECT 'best_gmroi', first(category ORDER BY avg_gmroi DESC, category), max(avg_gmroi) FROM category_gmroi
UNION ALL SELECT 'top_discount_target', max(age_group || '/' || region), max(target_score)
    FROM discount_targets WHERE target_rank = 1 AND target_score IS NOT NULL

-- uses: inventory_plan
SELECT
    category,
    count(*) AS n_products,
    favg(gmroi) AS avg_gmroi,
    sum(reorder_point)::BIGINT AS total_reorder_point,
    favg(gmroi) >= 1 AS breaks_even
FROM inventory_plan
WHERE category IS NOT NULL
GROUP BY category

WITH segments AS (
    SELECT
        segment,
        count(*) AS n_products,
        sum((SELECT count(*) FROM order_items i WHERE i.product_id = p.product_id))::BIGINT AS n_lines,
        avg((price - cogs)::DOUBLE / nullif(price, 0)) AS avg_margin
    FROM products p
    WHERE segment IS NOT NULL
    GROUP BY segment
)
SELECT
    segment, n_products, n_lines,
    100 * n_lines / nullif(sum(n_lines) OVER (), 0) AS line_share_pct,
    avg_margin,
    avg_margin IS NOT NULL AND row_number() OVER (ORDER BY avg_margin DESC NULLS LAST, segment) = 1 AS is_best_margin
FROM segments

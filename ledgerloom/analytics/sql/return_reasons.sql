WITH records AS (
    SELECT true AS is_total, 'All' AS category, r.* FROM product_returns r
    UNION ALL
    SELECT false, category, r.* FROM product_returns r JOIN products USING (product_id) WHERE category IS NOT NULL
),
reasons AS (
    SELECT
        is_total, category, return_reason,
        count(*) AS n_records,
        sum(return_quantity)::BIGINT AS units,
        sum(refund_amount) AS refunded
    FROM records
    WHERE return_reason IS NOT NULL
    GROUP BY ALL
)
SELECT
    * EXCLUDE (refunded),
    refunded::DOUBLE AS total_refund,
    100 * refunded::DOUBLE / if(sum(refunded) OVER own > 0, sum(refunded) OVER own, 1) AS refund_share_pct,
    row_number() OVER (PARTITION BY is_total, category ORDER BY n_records DESC, return_reason) = 1 AS is_top_reason
FROM reasons
WINDOW own AS (PARTITION BY is_total, category)

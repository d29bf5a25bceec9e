-- uses: order_returns
WITH categories AS (
    SELECT
        category,
        count(*) AS n_orders,
        count(*) FILTER (is_returned) AS n_returned,
        100 * count(*) FILTER (is_returned) / count(*) AS return_rate_pct,
        fsum(max_refund) AS total_refund
    FROM order_returns
    GROUP BY category
)
SELECT
    *,
    100 * total_refund / if(sum(total_refund) OVER () > 0, sum(total_refund) OVER (), 1) AS refund_share_pct,
    100 * sum(n_returned) OVER () / sum(n_orders) OVER () AS overall_rate_pct,
    CASE
        WHEN n_returned * sum(n_orders) OVER () > n_orders * sum(n_returned) OVER () THEN 'high'
        WHEN 10 * n_returned * sum(n_orders) OVER () > 7 * n_orders * sum(n_returned) OVER () THEN 'medium'
        ELSE 'low'
    END AS band
FROM categories
QUALIFY category IS NOT NULL

-- uses: order_returns
SELECT
    count(*) AS n_orders,
    count(*) FILTER (is_returned) AS n_returned,
    100 * count(*) FILTER (is_returned) / nullif(count(*), 0) AS return_rate_pct,
    coalesce(fsum(max_refund), 0) AS refunds,
    CASE WHEN fsum(net_revenue) > 0 THEN least(100 * fsum(max_refund) / fsum(net_revenue), 100) END AS refund_pct
FROM order_returns

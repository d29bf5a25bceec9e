-- uses: sold_lines
WITH channels AS (
    SELECT
        coalesce(acquisition_channel, 'Unknown') AS acquisition_channel,
        count(DISTINCT customer_id) AS n_customers,
        sum(net_revenue)::DOUBLE / count(DISTINCT customer_id) AS avg_ltv,
        count(DISTINCT order_id) / count(DISTINCT customer_id) AS avg_orders,
        sum(net_revenue)::DOUBLE AS total_revenue
    FROM sold_lines
    WHERE customer_id IS NOT NULL
    GROUP BY 1
)
SELECT
    *,
    100 * total_revenue / nullif(sum(total_revenue) OVER (), 0) AS revenue_share_pct,
    (row_number() OVER (ORDER BY avg_ltv DESC, acquisition_channel))::INT AS ltv_rank
FROM channels

-- uses: sold_lines, deliveries
WITH regions AS (
    SELECT
        coalesce(region, 'Unknown') AS region,
        sum(net_revenue)::DOUBLE AS total_revenue,
        count(DISTINCT customer_id) AS n_customers,
        count(DISTINCT order_id) AS n_orders,
        avg(net_revenue) AS avg_line_revenue,
        round_even(sum(net_revenue)::DOUBLE / nullif(count(DISTINCT customer_id), 0), 0) AS revenue_per_customer
    FROM sold_lines
    GROUP BY 1
),
punctuality AS (
    SELECT region, 100 * count(*) FILTER (days < 5) / count(*) AS on_time_pct
    FROM deliveries
    WHERE region <> 'Unknown'
    GROUP BY region
)
SELECT
    region, total_revenue, n_customers, n_orders, avg_line_revenue,
    100 * total_revenue / nullif(sum(total_revenue) OVER (), 0) AS revenue_share_pct,
    revenue_per_customer,
    coalesce(revenue_per_customer > median(revenue_per_customer) OVER (), false) AS above_median,
    (row_number() OVER (ORDER BY total_revenue DESC, region))::INT AS revenue_rank,
    on_time_pct,
    coalesce(on_time_pct >= 85, false) AS meets_target
FROM regions
LEFT JOIN punctuality USING (region)

-- uses: sold_lines
WITH districts AS (
    SELECT
        coalesce(region, 'Unknown') AS region,
        coalesce(district, 'Unknown') AS district,
        sum(net_revenue)::DOUBLE AS total_revenue,
        count(DISTINCT customer_id) AS n_customers
    FROM sold_lines
    GROUP BY 1, 2
)
SELECT
    (row_number() OVER (ORDER BY total_revenue DESC, region, district))::INT AS revenue_rank,
    *,
    total_revenue / greatest(n_customers, 1) AS revenue_per_customer
FROM districts
QUALIFY revenue_rank <= 15

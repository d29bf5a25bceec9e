-- uses: sold_lines
WITH cells AS (
    SELECT
        coalesce(gender, 'Unknown') AS gender,
        coalesce(age_group, 'Unknown') AS age_group,
        count(DISTINCT order_id) AS n_orders,
        count(DISTINCT order_id) FILTER (return_quantity > 0) AS n_returned
    FROM sold_lines
    GROUP BY 1, 2
)
SELECT
    *,
    100 * n_returned / n_orders AS return_rate_pct,
    row_number() OVER (ORDER BY n_returned / n_orders DESC, gender, age_group) = 1 AS is_worst
FROM cells

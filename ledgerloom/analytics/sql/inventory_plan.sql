WITH stocked AS (
    SELECT
        product_id,
        sum(units_sold)::BIGINT AS units_sold,
        count(snapshot_date) AS n_months,
        avg(stock_on_hand) AS avg_stock,
        first(stock_on_hand ORDER BY snapshot_date DESC NULLS LAST, stock_on_hand DESC) AS latest_stock,
        greatest(30 * count(snapshot_date), 1) AS days
    FROM inventory
    GROUP BY product_id
)
SELECT
    product_id, category, units_sold, n_months, avg_stock, latest_stock,
    CASE WHEN avg_stock * cogs > 0 THEN (price - cogs)::DOUBLE * units_sold / (avg_stock * cogs) ELSE 0 END AS gmroi,
    units_sold / days AS daily_demand,
    15 * units_sold / days AS safety_stock,
    ceil(45 * units_sold / days)::BIGINT AS reorder_point
FROM stocked
JOIN products USING (product_id)

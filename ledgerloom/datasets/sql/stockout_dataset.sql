WITH stocked AS (
    SELECT
        product_id,
        avg(units_sold) AS avg_monthly_units_sold,
        avg(stock_on_hand) AS avg_stock_on_hand,
        avg(nullif(fill_rate, 'NaN')) AS avg_fill_rate,
        avg(nullif(sell_through_rate, 'NaN')) AS avg_sell_through,
        avg(stockout_days) AS avg_stockout_days,
        count(snapshot_date) AS n_months,
        first(stock_on_hand ORDER BY snapshot_date DESC NULLS LAST, stock_on_hand DESC) AS stock_on_hand
    FROM inventory
    GROUP BY product_id
)
SELECT
    stocked.*,
    price::DOUBLE AS price,
    cogs::DOUBLE AS cogs,
    (price - cogs)::DOUBLE / nullif(price, 0) AS gross_margin,
    avg_monthly_units_sold / 30 AS daily_velocity,
    CASE WHEN avg_stock_on_hand * cogs > 0
        THEN (price - cogs) * avg_monthly_units_sold * n_months / (avg_stock_on_hand * cogs) ELSE 0 END AS gmroi,
    category IS NOT DISTINCT FROM 'GenZ' AS category_genz,
    category IS NOT DISTINCT FROM 'Outdoor' AS category_outdoor,
    category IS NOT DISTINCT FROM 'Streetwear' AS category_streetwear,
    (avg_monthly_units_sold > 0 AND stock_on_hand <= avg_monthly_units_sold)::INT AS stockout_risk
FROM stocked
JOIN products USING (product_id)

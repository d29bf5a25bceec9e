WITH stocked AS (
    SELECT
        product_id,
        favg(nullif(sell_through_rate, 'NaN')) AS avg_sell_through,
        any_value((price - cogs) * 1e4 / nullif(price * 1e4, 0)) AS margin,
        first(stock_on_hand ORDER BY snapshot_date DESC NULLS LAST, stock_on_hand DESC) AS latest_stock
    FROM inventory
    LEFT JOIN products USING (product_id)
    GROUP BY product_id
),
limited AS (
    SELECT
        *,
        quantile_cont(avg_sell_through, 0.25) OVER () AS sell_through_limit,
        quantile_cont(margin, 0.25) OVER () AS margin_limit
    FROM stocked
)
SELECT
    *,
    coalesce(avg_sell_through <= sell_through_limit AND margin <= margin_limit AND latest_stock > 0, false) AS is_zombie
FROM limited

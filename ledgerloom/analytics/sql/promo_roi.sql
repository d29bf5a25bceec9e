-- uses: sold_lines
WITH totals AS (
    SELECT
        coalesce(promo_type, 'None') AS promo_type,
        sum(net_revenue)::DOUBLE AS net_revenue,
        coalesce(sum(line_cogs), 0)::DOUBLE AS total_cogs,
        sum(discount_amount)::DOUBLE AS total_discount,
        sum(quantity * unit_price::DECIMAL(28, 4))::DOUBLE AS list_revenue,
        sum(quantity)::BIGINT AS units,
        count(DISTINCT order_id) AS n_orders
    FROM sold_lines
    GROUP BY 1
),
rated AS (
    SELECT
        *,
        least(greatest(coalesce(round_even(1000 * (net_revenue - total_cogs) / nullif(net_revenue, 0), 0) / 10, 0),
            -100), 200) AS margin_pct,
        least(greatest(coalesce(round_even(1000 * total_discount / nullif(list_revenue, 0), 0) / 10, 0), 0), 200)
            AS discount_pct,
        round_even(net_revenue / n_orders / 1000, 0) / 1000 AS millions_per_order
    FROM totals
)
SELECT
    *,
    promo_type <> 'None'
        AND row_number() OVER (ORDER BY promo_type = 'None', margin_pct DESC, net_revenue DESC, promo_type) = 1
        AS is_best,
    promo_type <> 'None'
        AND row_number() OVER (ORDER BY promo_type = 'None', margin_pct, net_revenue DESC, promo_type) = 1 AS is_worst
FROM rated

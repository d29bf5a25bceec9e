-- uses: sold_lines
WITH totals AS (
    SELECT
        product_id,
        category,
        sum(net_revenue)::DOUBLE AS net_revenue,
        coalesce(sum(line_cogs), 0)::DOUBLE AS total_cogs,
        sum(quantity)::BIGINT AS units,
        count(DISTINCT order_id) AS n_orders,
        100 * count(*) FILTER (refund_amount > 0) / count(*) AS return_rate_pct
    FROM sold_lines
    GROUP BY 1, 2
),
rated AS (
    SELECT
        *,
        100 * net_revenue / nullif(sum(net_revenue) OVER (), 0) AS revenue_share_pct,
        least(greatest(coalesce(round_even(1e4 * (net_revenue - total_cogs) / nullif(net_revenue, 0), 0) / 100, 0),
            -200), 200) AS margin_pct
    FROM totals
)
SELECT
    *,
    CASE
        WHEN net_revenue > median(net_revenue) OVER ()
            THEN if(margin_pct > median(margin_pct) OVER (), 'Stars', 'Cash Cows')
        ELSE if(margin_pct > median(margin_pct) OVER (), 'Question Marks', 'Dogs')
    END AS portfolio_class
FROM rated

-- uses: sold_lines, order_returns, rfm_segments, stockout_seasonality
-- uses: sla_impact, portfolio_summary, region_opportunity
WITH daily AS (SELECT sum(net_revenue)::DOUBLE / nullif(count(DISTINCT order_date), 0) AS revenue FROM sold_lines),
months AS (
    SELECT round_even(1000 * avg(revenue) / (SELECT nullif(avg(revenue), 0) FROM daily_ledger), 0) AS per_mille
    FROM daily_ledger
    GROUP BY month(ledger_date)
)
SELECT 'return_saving' AS estimate, 0.3 * coalesce(fsum(max_refund), 0) AS value FROM order_returns
UNION ALL SELECT 'win_back', 0.2 * coalesce(sum(total_revenue), 0) FROM rfm_segments WHERE segment = 'At-Risk'
UNION ALL SELECT 'stockout_loss', 12 * revenue * (SELECT max(avg_stockout_days) FROM stockout_seasonality) FROM daily
UNION ALL SELECT 'stock_saving', 30 * revenue FROM daily
UNION ALL SELECT 'peak_top_up_pct', trunc((max(per_mille) - 500) / 10) FROM months
UNION ALL SELECT 'sla_gain', coalesce(
    max(return_rate_pct) FILTER (speed = 'very_late') - max(return_rate_pct) FILTER (speed = 'on_time'), 0) / 2
    FROM sla_impact
UNION ALL SELECT 'dogs_saving', 0.15 * coalesce(sum(total_revenue), 0)
    FROM portfolio_summary WHERE portfolio_class = 'Dogs'
UNION ALL SELECT 'region_uplift', (max(revenue_per_customer) - min(revenue_per_customer))
    * first(n_customers ORDER BY revenue_per_customer NULLS LAST, region) FROM region_opportunity

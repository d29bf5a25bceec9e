-- uses: daily_sales
SELECT
    s.store_id,
    order_date,
    daily_revenue::DOUBLE AS internal_revenue,
    coalesce(l.revenue, daily_revenue)::DOUBLE AS revenue,
    CASE WHEN l.revenue IS NULL THEN 'internal' ELSE 'GT' END AS revenue_source
FROM daily_sales s
LEFT JOIN daily_ledger l ON l.store_id = s.store_id AND ledger_date = order_date

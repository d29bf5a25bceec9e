-- uses: daily_sales
WITH shared AS (
    SELECT l.store_id, ledger_date, daily_revenue, revenue, abs(daily_revenue - revenue) AS gap
    FROM daily_sales s
    JOIN daily_ledger l ON l.store_id = s.store_id AND ledger_date = order_date
)
SELECT
    store_id,
    (row_number() OVER (PARTITION BY store_id ORDER BY gap DESC, ledger_date))::INT AS mismatch_rank,
    ledger_date,
    daily_revenue::DOUBLE AS internal_revenue,
    revenue::DOUBLE AS ledger_revenue,
    gap::DOUBLE AS delta,
    gap > 1000000 AS over_threshold,
    count(*) OVER store AS n_shared_days,
    (sum(gap) OVER store)::DOUBLE AS total_delta,
    count(*) FILTER (gap > 1000000) OVER store AS n_days_over
FROM shared
WINDOW store AS (PARTITION BY store_id)
QUALIFY mismatch_rank <= 10

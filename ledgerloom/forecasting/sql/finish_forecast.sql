-- uses: seasonal_baseline_forecast
WITH weekdays AS (
    SELECT store_id, isodow(ledger_date) AS weekday_no,
        avg(revenue) / nullif(avg(avg(revenue)) OVER (PARTITION BY store_id), 0) AS factor
    FROM daily_ledger
    GROUP BY 1, 2
),
months AS (
    SELECT store_id, month(ledger_date) AS month_no, median(cogs::DOUBLE / revenue) AS cost_share
    FROM daily_ledger
    WHERE revenue <> 0
    GROUP BY 1, 2
),
adjusted AS (
    SELECT
        f.store_id,
        forecast_date,
        f.revenue AS base_revenue,
        coalesce(factor, 1) AS weekday_factor,
        coalesce(cost_share, 0.875) AS cogs_ratio,
        round_even(100 * greatest(0, f.revenue * (0.9 + 0.1 * coalesce(factor, 1))), 0) AS cents
    FROM seasonal_baseline_forecast f
    LEFT JOIN weekdays w ON w.store_id = f.store_id AND weekday_no = isodow(forecast_date)
    LEFT JOIN months m ON m.store_id = f.store_id AND month_no = month(forecast_date)
)
SELECT * EXCLUDE (cents), cents / 100 AS revenue, round_even(greatest(0, cents * cogs_ratio), 0) / 100 AS cogs
FROM adjusted

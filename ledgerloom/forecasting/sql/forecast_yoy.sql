-- uses: seasonal_baseline_forecast
WITH earlier (store_id, day, prior_revenue) AS (
    SELECT store_id, ledger_date, revenue::DOUBLE FROM daily_ledger WHERE year(ledger_date) = 2022
    UNION ALL SELECT store_id, forecast_date, revenue FROM seasonal_baseline_forecast
),
compared AS (
    SELECT
        f.store_id, forecast_date, revenue, prior_revenue,
        100 * (revenue - prior_revenue) / nullif(prior_revenue, 0) AS yoy_pct
    FROM seasonal_baseline_forecast f
    LEFT JOIN earlier e
        ON e.store_id = f.store_id
        AND year(e.day) = year(forecast_date) - 1
        AND strftime(e.day, '%m-%d') = strftime(forecast_date, '%m-%d')
),
smoothed AS (
    SELECT *, if(count(yoy_pct) OVER w >= 3, avg(yoy_pct) OVER w, NULL) AS yoy_smooth_pct
    FROM compared
    WINDOW w AS (PARTITION BY store_id ORDER BY forecast_date ROWS 13 PRECEDING)
)
SELECT
    *,
    avg(yoy_smooth_pct) OVER (
        PARTITION BY store_id, year(forecast_date), if(forecast_date = DATE '2024-07-01', 2, quarter(forecast_date))
    ) AS quarter_avg_pct
FROM smoothed

-- uses: seasonal_baseline_forecast
WITH ahead AS (
    SELECT store_id, isodow(forecast_date)::INT - 1 AS day_of_week,
        sum(round(100 * revenue)) / (100 * count(*)) AS forecast_avg
    FROM seasonal_baseline_forecast
    GROUP BY 1, 2
),
recent AS (
    SELECT store_id, isodow(ledger_date)::INT - 1 AS day_of_week, avg(revenue) AS history_avg
    FROM daily_ledger
    WHERE year(ledger_date) IN (2021, 2022)
    GROUP BY 1, 2
)
SELECT
    store_id, day_of_week, forecast_avg, history_avg,
    CASE WHEN history_avg > 0 THEN 100 * (forecast_avg - history_avg) / history_avg END AS change_pct,
    row_number() OVER (PARTITION BY store_id ORDER BY forecast_avg DESC, day_of_week) = 1 AS is_best_day
FROM ahead
LEFT JOIN recent USING (store_id, day_of_week)

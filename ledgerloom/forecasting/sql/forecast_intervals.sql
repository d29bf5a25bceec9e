-- uses: ledger_measures, baseline_levels, baseline_profiles, seasonal_baseline_forecast
WITH tried AS (
    SELECT
        store_id,
        year_no - base_year AS years_ahead,
        amount::DOUBLE AS actual,
        level * pow(growth, year_no - base_year) * coalesce(profile, 1) AS predicted
    FROM ledger_measures
    JOIN baseline_levels USING (store_id, measure)
    LEFT JOIN baseline_profiles USING (store_id, measure, base_year, month_day)
    WHERE measure = 'revenue' AND year_no <= 2022 AND ledger_date - make_date(base_year, 12, 31) BETWEEN 1 AND 548
),
own AS (
    SELECT store_id, years_ahead, count(*) AS n_days, quantile_cont(actual / predicted, [0.1, 0.9]) AS q
    FROM tried
    WHERE predicted > 0
    GROUP BY store_id, years_ahead
    HAVING count(*) >= 30
),
ranged AS (
    SELECT store_id, forecast_date, revenue, n_days, coalesce(q, usual) AS q
    FROM (SELECT *, year(forecast_date) - 2022 AS years_ahead FROM seasonal_baseline_forecast)
    LEFT JOIN own USING (store_id, years_ahead)
    LEFT JOIN (SELECT years_ahead, [median(q[1]), median(q[2])] AS usual FROM own GROUP BY 1) USING (years_ahead)
)
SELECT
    store_id, forecast_date, revenue,
    CASE WHEN q IS NOT NULL THEN least(revenue, revenue * q[1], revenue * q[2]) END AS revenue_low,
    CASE WHEN q IS NOT NULL THEN greatest(revenue, revenue * q[1], revenue * q[2]) END AS revenue_high,
    coalesce(n_days, 0) AS n_backtest_days
FROM ranged

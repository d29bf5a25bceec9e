-- uses: baseline_levels, baseline_profiles
WITH days AS (
    SELECT *, DATE '2023-01-01' + unnest(range(548))::INT AS forecast_date FROM baseline_levels WHERE base_year = 2022
),
predicted AS (
    SELECT
        store_id, forecast_date, measure,
        round_even(100 * (level * pow(growth, year(forecast_date) - 2022) * coalesce(profile, 1)), 0) / 100 AS amount
    FROM (SELECT *, strftime(forecast_date, '%m-%d') AS month_day FROM days)
    LEFT JOIN baseline_profiles USING (store_id, measure, base_year, month_day)
)
SELECT
    store_id,
    forecast_date,
    max(amount) FILTER (measure = 'revenue') AS revenue,
    max(amount) FILTER (measure = 'cogs') AS cogs
FROM predicted
GROUP BY 1, 2

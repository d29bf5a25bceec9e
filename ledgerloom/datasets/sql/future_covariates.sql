-- uses: daily_series, daily_traffic
WITH history AS (
    SELECT
        store_id,
        month(order_date) AS month_no,
        isodow(order_date) - 1 AS weekday_no,
        coalesce(sessions, 0) AS sessions,
        coalesce(bounce, median(bounce) OVER (PARTITION BY store_id)) AS bounce
    FROM daily_series
    LEFT JOIN daily_traffic USING (store_id, order_date)
    WHERE order_date <= DATE '2022-12-31'
),
stores AS (SELECT store_id, avg(sessions) AS usual_sessions, favg(bounce) AS usual_bounce FROM history GROUP BY ALL),
slots AS (SELECT store_id, month_no, weekday_no, avg(sessions) AS slot_sessions FROM history GROUP BY ALL),
months AS (SELECT store_id, month_no, favg(bounce) AS month_bounce FROM history GROUP BY ALL),
days AS (SELECT *, DATE '2023-01-01' + unnest(range(548))::INT AS forecast_date FROM stores),
dated AS (SELECT *, month(forecast_date) AS month_no, isodow(forecast_date) - 1 AS weekday_no FROM days)
SELECT
    store_id,
    forecast_date,
    weekday_no::INT AS day_of_week,
    (strftime(forecast_date, '%m-%d') IN ('01-01', '04-30', '05-01', '09-02'))::INT AS is_public_holiday,
    (strftime(forecast_date, '%m-%d') IN ('11-11', '12-12')
        OR (month_no = 11 AND weekday_no = 4 AND day(forecast_date) BETWEEN 22 AND 28))::INT AS is_mega_sale,
    0::BIGINT AS n_active_promos,
    coalesce(slot_sessions, usual_sessions, 0) AS total_sessions,
    coalesce(month_bounce, usual_bounce, 0) AS avg_bounce_rate
FROM dated
LEFT JOIN slots USING (store_id, month_no, weekday_no)
LEFT JOIN months USING (store_id, month_no)

-- uses: seasonal_baseline_forecast
WITH months AS (
    SELECT
        store_id,
        year(forecast_date)::INT AS year_no,
        month(forecast_date)::INT AS month_no,
        count(*) AS n_days,
        sum(round(100 * revenue)) / (100 * count(*)) AS avg_revenue
    FROM seasonal_baseline_forecast
    GROUP BY 1, 2, 3
),
pooled AS (SELECT *, avg(avg_revenue) OVER (PARTITION BY store_id, month_no) AS month_avg_revenue FROM months)
SELECT
    *,
    month_no = first(month_no) OVER (PARTITION BY store_id ORDER BY month_avg_revenue DESC, month_no) AS is_peak_month,
    month_no = first(month_no) OVER (PARTITION BY store_id ORDER BY month_avg_revenue, month_no) AS is_trough_month
FROM pooled

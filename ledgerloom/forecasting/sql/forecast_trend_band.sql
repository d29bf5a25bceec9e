-- uses: seasonal_baseline_forecast
SELECT
    store_id, forecast_date, revenue,
    avg(revenue) OVER w AS trend,
    avg(revenue) OVER w - coalesce(stddev_samp(revenue) OVER w, 0) AS band_low,
    avg(revenue) OVER w + coalesce(stddev_samp(revenue) OVER w, 0) AS band_high,
    forecast_date IN (DATE '2023-11-11', DATE '2023-12-12', DATE '2024-06-06') AS is_sale_day
FROM seasonal_baseline_forecast
WINDOW w AS (PARTITION BY store_id ORDER BY forecast_date ROWS BETWEEN 15 PRECEDING AND 14 FOLLOWING)

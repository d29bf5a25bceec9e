-- uses: daily_series, daily_traffic, order_calendar
WITH returned AS (
    SELECT store_id, order_date, sum(return_quantity)::BIGINT AS units
    FROM product_returns
    JOIN shop_orders USING (order_id)
    GROUP BY ALL
)
SELECT
    s.*,
    (SELECT count(*) FROM promotions WHERE s.order_date BETWEEN start_date AND end_date) AS n_active_promos,
    day_of_week, month_no, quarter_no, year_no, day_of_year,
    is_weekend, is_month_end, is_quarter_end, is_public_holiday, is_mega_sale, is_tet,
    coalesce(sessions, 0) AS total_sessions,
    coalesce(bounce, median(bounce) OVER store) AS avg_bounce_rate,
    duration AS avg_session_dur,
    coalesce(lag(daily_revenue, 1) OVER w, if(count(*) OVER store > 1, first(daily_revenue) OVER w, NULL))
        AS revenue_lag_1,
    coalesce(lag(daily_cogs, 1) OVER w, if(count(*) OVER store > 1, first(daily_cogs) OVER w, NULL)) AS cogs_lag_1,
    coalesce(lag(daily_revenue, 7) OVER w, if(count(*) OVER store > 7, first(daily_revenue) OVER w, NULL))
        AS revenue_lag_7,
    coalesce(lag(daily_cogs, 7) OVER w, if(count(*) OVER store > 7, first(daily_cogs) OVER w, NULL)) AS cogs_lag_7,
    coalesce(lag(daily_revenue, 30) OVER w, if(count(*) OVER store > 30, first(daily_revenue) OVER w, NULL))
        AS revenue_lag_30,
    coalesce(lag(daily_cogs, 30) OVER w, if(count(*) OVER store > 30, first(daily_cogs) OVER w, NULL)) AS cogs_lag_30,
    lag(daily_revenue, 365) OVER w AS revenue_lag_365,
    lag(daily_cogs, 365) OVER w AS cogs_lag_365,
    avg(daily_revenue) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS revenue_rolling_7,
    avg(coalesce(sessions, 0)) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS sessions_rolling_7,
    avg(daily_revenue) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS revenue_rolling_30,
    avg(coalesce(sessions, 0)) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS sessions_rolling_30,
    coalesce(units, 0) AS daily_returns,
    round_even(10000 * coalesce(units, 0) / greatest(total_units_sold, 1), 0) / 10000 AS return_rate
FROM daily_series s
JOIN order_calendar USING (order_date)
LEFT JOIN daily_traffic USING (store_id, order_date)
LEFT JOIN returned USING (store_id, order_date)
WINDOW store AS (PARTITION BY store_id), w AS (PARTITION BY store_id ORDER BY order_date)

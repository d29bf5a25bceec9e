-- uses: daily_series
WITH kept AS (
    SELECT
        store_id,
        order_date,
        CASE WHEN order_date <= DATE '2021-12-31' THEN 'train' WHEN order_date <= DATE '2022-06-30' THEN 'val'
            ELSE 'test' END AS split_name,
        daily_revenue,
        daily_cogs,
        lag(daily_revenue, 365) OVER w AS revenue_lag,
        lag(daily_cogs, 365) OVER w AS cogs_lag
    FROM daily_series
    WINDOW w AS (PARTITION BY store_id ORDER BY order_date)
    QUALIFY split_name <> 'train' OR revenue_lag IS NOT NULL
)
SELECT
    * EXCLUDE (revenue_lag, cogs_lag),
    coalesce(revenue_lag, (SELECT favg(revenue_lag) FROM kept WHERE split_name = 'train')) AS revenue_lag_365,
    coalesce(cogs_lag, (SELECT favg(cogs_lag) FROM kept WHERE split_name = 'train')) AS cogs_lag_365
FROM kept

WITH stores AS (SELECT store_id, avg(revenue) AS store_mean FROM daily_ledger GROUP BY ALL),
months AS (
    SELECT
        store_id,
        month(ledger_date)::INT AS month_no,
        avg(revenue) AS avg_revenue,
        round_even(1000 * avg(revenue) / nullif(any_value(store_mean), 0), 0) / 1000 AS seasonal_index
    FROM daily_ledger
    JOIN stores USING (store_id)
    GROUP BY 1, 2
)
SELECT
    *,
    CASE WHEN seasonal_index >= 1.5 THEN 'high' WHEN seasonal_index >= 1 THEN 'medium'
        WHEN seasonal_index < 1 THEN 'low' END AS band,
    seasonal_index IS NOT NULL
        AND row_number() OVER (PARTITION BY store_id ORDER BY seasonal_index DESC, month_no) = 1 AS is_peak,
    seasonal_index IS NOT NULL
        AND row_number() OVER (PARTITION BY store_id ORDER BY seasonal_index, month_no) = 1 AS is_low
FROM months

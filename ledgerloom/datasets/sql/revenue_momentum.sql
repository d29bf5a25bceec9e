-- uses: merge_ledger_revenue
-- The momentum features of two series per store: the ledger itself, and the days with sales as corrected by it.
WITH series AS (
    SELECT 'ledger' AS basis, store_id, ledger_date AS day, revenue::DOUBLE AS y FROM daily_ledger
    UNION ALL SELECT 'sales', store_id, order_date, revenue FROM merge_ledger_revenue
),
prepared AS (
    SELECT
        *,
        coalesce(median(y) FILTER (day <= DATE '2021-12-31') OVER (PARTITION BY basis, store_id), 0) AS usual,
        list(y) OVER (PARTITION BY basis, store_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS past
    FROM series
),
smoothed AS (
    SELECT
        * EXCLUDE (past),
        coalesce(list_reduce(past, lambda e, x: 2 / 8 * x + 6 / 8 * e), usual) AS ema_7,
        coalesce(list_reduce(past, lambda e, x: 2 / 15 * x + 13 / 15 * e), usual) AS ema_14,
        coalesce(list_reduce(past, lambda e, x: 2 / 31 * x + 29 / 31 * e), usual) AS ema_30
    FROM prepared
)
SELECT
    basis, store_id, day, y,
    coalesce(lag(y, 1) OVER w, usual) AS lag_1,
    coalesce(lag(y, 2) OVER w, usual) AS lag_2,
    coalesce(lag(y, 3) OVER w, usual) AS lag_3,
    coalesce(lag(y, 7) OVER w, usual) AS lag_7,
    coalesce(lag(y, 14) OVER w, usual) AS lag_14,
    coalesce(lag(y, 30) OVER w, usual) AS lag_30,
    coalesce(lag(y, 90) OVER w, usual) AS lag_90,
    coalesce(lag(y, 364) OVER w, usual) AS lag_364,
    coalesce(avg(y) OVER w7, usual) AS roll_mean_7,
    coalesce(avg(y) OVER w14, usual) AS roll_mean_14,
    coalesce(avg(y) OVER w30, usual) AS roll_mean_30,
    coalesce(stddev_samp(y) OVER w7, 0) AS roll_std_7,
    coalesce(stddev_samp(y) OVER w14, 0) AS roll_std_14,
    coalesce(stddev_samp(y) OVER w30, 0) AS roll_std_30,
    coalesce(max(y) OVER w7, usual) AS roll_max_7,
    coalesce(max(y) OVER w14, usual) AS roll_max_14,
    coalesce(max(y) OVER w30, usual) AS roll_max_30,
    coalesce(min(y) OVER w7, usual) AS roll_min_7,
    coalesce(min(y) OVER w14, usual) AS roll_min_14,
    coalesce(min(y) OVER w30, usual) AS roll_min_30,
    ema_7, ema_14, ema_30
FROM smoothed
WINDOW
    w AS (PARTITION BY basis, store_id ORDER BY day),
    w7 AS (PARTITION BY basis, store_id ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
    w14 AS (PARTITION BY basis, store_id ORDER BY day ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING),
    w30 AS (PARTITION BY basis, store_id ORDER BY day ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)

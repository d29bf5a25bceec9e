WITH RECURSIVE histories AS (
    SELECT store_id, list(revenue::DOUBLE ORDER BY ledger_date) AS ys
    FROM daily_ledger
    WHERE ledger_date <= DATE '2022-12-31'
    GROUP BY store_id
    HAVING count(*) >= 364 AND max(ledger_date) >= DATE '2022-12-01'
),
states (store_id, step, recent, ema) AS (
    SELECT store_id, 0, ys[-364:], list_reduce(ys, lambda e, x: e + 2 / 15 * (x - e)) FROM histories
    UNION ALL
    SELECT store_id, step + 1, list_append(recent[2:], y), ema + 2 / 15 * (y - ema)
    FROM (
        SELECT
            *,
            greatest(0, 0.25 * recent[-7] + 0.35 * recent[1] + 0.2 * list_avg(recent[-30:]) + 0.2 * ema
                - 0.02 * list_stddev_samp(recent[-14:])) AS y
        FROM states
        WHERE step < 548
    )
)
SELECT
    store_id,
    DATE '2023-01-01' + step AS forecast_date,
    recent[-7] AS lag_7,
    recent[1] AS lag_364,
    list_avg(recent[-30:]) AS roll_mean_30,
    list_stddev_samp(recent[-14:]) AS roll_std_14,
    ema AS ema_14,
    lead(recent[-1]) OVER (PARTITION BY store_id ORDER BY step) AS revenue
FROM states
QUALIFY step < 548

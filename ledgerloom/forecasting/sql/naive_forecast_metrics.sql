WITH scored AS (
    SELECT store_id, ledger_date, revenue::DOUBLE AS y,
        (revenue - lag(revenue) OVER (PARTITION BY store_id ORDER BY ledger_date))::DOUBLE AS miss
    FROM daily_ledger
    QUALIFY miss IS NOT NULL AND ledger_date BETWEEN DATE '2022-01-01' AND DATE '2022-06-30'
)
SELECT
    store_id,
    count(*) AS n_days,
    avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse,
    CASE WHEN min(y) < max(y) THEN 1 - sum(miss * miss) / (count(*) * var_pop(y)) END AS r2,
    sum(abs(miss)) / nullif(sum(abs(y)), 0) AS wape,
    100 * avg(abs(miss / nullif(y, 0))) AS mape_pct
FROM scored
GROUP BY store_id

WITH spans AS (
    SELECT store_id, min(ledger_date) AS first_day, max(ledger_date) AS last_day FROM daily_ledger GROUP BY ALL
)
SELECT store_id, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS missing_date FROM spans
EXCEPT
SELECT store_id, ledger_date FROM daily_ledger

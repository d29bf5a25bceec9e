SELECT
    store_id,
    ledger_date,
    year(ledger_date) AS year_no,
    strftime(ledger_date, '%m-%d') AS month_day,
    unnest(['revenue', 'cogs']) AS measure,
    unnest([revenue, cogs]) AS amount
FROM daily_ledger

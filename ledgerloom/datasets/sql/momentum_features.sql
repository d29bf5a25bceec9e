-- uses: revenue_momentum
SELECT * EXCLUDE (basis) RENAME (day AS ledger_date, y AS revenue)
FROM revenue_momentum
WHERE basis = 'ledger'

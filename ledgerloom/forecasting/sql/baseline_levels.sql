-- uses: ledger_measures
WITH full_years AS (
    SELECT store_id, measure, year_no, sum(amount)::DOUBLE AS total
    FROM ledger_measures
    GROUP BY store_id, measure, year_no
    HAVING count(DISTINCT month(ledger_date)) = 12
),
compared AS (
    SELECT *, first(total) OVER w AS first_total, year_no - first(year_no) OVER w AS n_years
    FROM full_years
    WINDOW w AS (PARTITION BY store_id, measure ORDER BY year_no)
)
SELECT
    store_id,
    measure,
    year_no::INT AS base_year,
    total / 365 AS level,
    CASE WHEN n_years > 0 AND total > 0 AND first_total > 0 THEN pow(total / first_total, 1 / n_years) ELSE 1 END
        AS growth
FROM compared
WHERE year_no IN (2020, 2021, 2022)

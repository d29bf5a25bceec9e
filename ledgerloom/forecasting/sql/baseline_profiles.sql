-- uses: ledger_measures
WITH relative AS (
    SELECT *, amount / nullif(avg(amount) OVER (PARTITION BY store_id, measure, year_no), 0) AS share
    FROM ledger_measures
),
fitted AS (SELECT *, unnest([2020, 2021, 2022]) AS base_year FROM relative)
SELECT store_id, measure, base_year, month_day, avg(share) AS profile
FROM fitted
WHERE year_no <= base_year
GROUP BY ALL

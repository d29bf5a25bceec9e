-- uses: ledger_measures, baseline_levels, baseline_profiles
WITH scored AS (
    SELECT
        store_id, measure, base_year, growth,
        amount::DOUBLE AS y,
        amount - level * pow(growth, year_no - base_year) * coalesce(profile, 1) AS miss
    FROM ledger_measures
    JOIN baseline_levels USING (store_id, measure)
    LEFT JOIN baseline_profiles USING (store_id, measure, base_year, month_day)
    WHERE year_no IN (2021, 2022) AND base_year IN (2020, 2022)
)
SELECT
    store_id, measure, base_year, growth,
    count(*) AS n_days,
    avg(abs(miss)) AS mae,
    sum(abs(miss)) / nullif(sum(abs(y)), 0) AS wape,
    100 * avg(abs(miss / nullif(y, 0))) AS mape_pct
FROM scored
GROUP BY 1, 2, 3, 4

-- uses: tet_dates
WITH fixed (event_name, month_no, day_no, first_offset, last_offset) AS (
    VALUES
        ('new_year', 1, 1, -1, 1), ('liberation_day', 4, 30, -1, 0), ('labour_day', 5, 1, 0, 1),
        ('double_6', 6, 6, -1, 1), ('double_7', 7, 7, -1, 1), ('double_8', 8, 8, -1, 1),
        ('national_day', 9, 2, -1, 1), ('double_9', 9, 9, -1, 1), ('double_10', 10, 10, -1, 1),
        ('double_11', 11, 11, -2, 1), ('double_12', 12, 12, -2, 1), ('year_end', 12, 31, -3, 0)
),
yearly AS (
    SELECT event_name, make_date(unnest(range(2012, 2026)), month_no, day_no) AS centre, first_offset, last_offset
    FROM fixed
    UNION ALL
    SELECT 'tet', tet, -7, 3 FROM tet_dates
),
days AS (SELECT event_name, centre, unnest(range(first_offset, last_offset + 1))::INT AS day_offset FROM yearly)
SELECT
    event_name,
    year(centre)::INT AS year_no,
    day_offset,
    centre + day_offset AS event_date,
    count(store_id) AS n_stores,
    coalesce(sum(revenue), 0)::DOUBLE AS revenue
FROM days
LEFT JOIN daily_ledger ON ledger_date = centre + day_offset
GROUP BY 1, 2, 3, 4

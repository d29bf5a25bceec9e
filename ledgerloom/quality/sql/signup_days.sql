SELECT
    CASE WHEN regexp_matches(signup_date, '^\d{4}-\d{2}-\d{2}') AND signup_date NOT LIKE '0000%'
        THEN try_cast(signup_date[:10] AS DATE)
    END AS signup_day
FROM shop_customers

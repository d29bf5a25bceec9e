-- uses: tet_dates
WITH parts AS (
    SELECT DISTINCT
        order_date,
        year(order_date)::INT AS year_no,
        quarter(order_date)::INT AS quarter_no,
        month(order_date)::INT AS month_no,
        day(order_date)::INT AS day_of_month,
        dayofyear(order_date)::INT AS day_of_year,
        week(order_date)::INT AS week_of_year,
        isodow(order_date)::INT - 1 AS day_of_week
    FROM shop_orders
)
SELECT
    *,
    (day_of_week >= 5)::INT AS is_weekend,
    (day_of_month = 1)::INT AS is_month_start,
    (month(order_date + 1) <> month_no)::INT AS is_month_end,
    (quarter(order_date + 1) <> quarter_no)::INT AS is_quarter_end,
    (year(order_date + 1) <> year_no)::INT AS is_year_end,
    round(sin(2 * pi() * day_of_week / 7), 9) + 0 AS sin_dow,
    round(cos(2 * pi() * day_of_week / 7), 9) + 0 AS cos_dow,
    round(sin(2 * pi() * day_of_year / 365.25), 9) + 0 AS sin_doy,
    round(cos(2 * pi() * day_of_year / 365.25), 9) + 0 AS cos_doy,
    round(sin(2 * pi() * month_no / 12), 9) + 0 AS sin_month,
    round(cos(2 * pi() * month_no / 12), 9) + 0 AS cos_month,
    (strftime(order_date, '%m-%d') IN ('01-01', '04-30', '05-01', '09-02'))::INT AS is_public_holiday,
    (strftime(order_date, '%m-%d') IN ('11-11', '12-12')
        OR (month_no = 11 AND day_of_week = 4 AND day_of_month BETWEEN 22 AND 28))::INT AS is_mega_sale,
    (EXISTS (SELECT 1 FROM tet_dates WHERE order_date - tet BETWEEN -14 AND 3))::INT AS is_tet
FROM parts

-- uses: revenue_momentum, order_calendar, daily_dataset
WITH joined AS (
    SELECT
        d.store_id,
        d.order_date,
        y AS target_revenue,
        c.* EXCLUDE (order_date, is_public_holiday, is_mega_sale, is_tet),
        m.* EXCLUDE (basis, store_id, day, y),
        d.is_public_holiday, d.is_mega_sale, d.n_active_promos, d.total_sessions, d.avg_bounce_rate
    FROM daily_dataset d
    JOIN order_calendar c ON c.order_date = d.order_date
    JOIN revenue_momentum m ON basis = 'sales' AND m.store_id = d.store_id AND day = d.order_date
)
SELECT store_id, order_date, coalesce(COLUMNS(* EXCLUDE (store_id, order_date))::DOUBLE, 0) AS '\0'
FROM joined

-- uses: consumer_carts
WITH carts AS (
    SELECT 10 * round_even(ten_thousandths / 100000, 0) AS cart, count(*) AS n FROM consumer_carts GROUP BY 1
)
SELECT
    (SELECT quantile_cont(payment_value::DOUBLE, 0.95) FROM shop_orders) AS cutoff,
    coalesce(sum(n), 0)::BIGINT AS n_kept,
    first(cart ORDER BY n DESC, cart) AS modal_value,
    coalesce(max(n), 0) AS n_modal,
    1.15 * first(cart ORDER BY n DESC, cart) AS threshold
FROM carts

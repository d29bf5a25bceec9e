SELECT
    'cancelled_method' AS question,
    payment_method AS label,
    count(*) AS n_orders,
    avg(payment_value) AS avg_payment,
    row_number() OVER (ORDER BY count(*) DESC, payment_method) = 1 AS is_top
FROM shop_orders
WHERE order_status = 'cancelled' AND payment_method IS NOT NULL
GROUP BY payment_method
UNION ALL
SELECT
    'installments',
    installments::TEXT,
    count(*),
    avg(payment_value),
    count(payment_value) > 0 AND row_number() OVER (ORDER BY avg(payment_value) DESC NULLS LAST, installments::TEXT) = 1
FROM shop_orders
WHERE installments IS NOT NULL
GROUP BY installments

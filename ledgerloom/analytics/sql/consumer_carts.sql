SELECT (payment_value::DECIMAL(28, 4) * 10000)::HUGEINT AS ten_thousandths
FROM shop_orders
WHERE payment_value::DOUBLE < (SELECT quantile_cont(payment_value::DOUBLE, 0.95) FROM shop_orders)

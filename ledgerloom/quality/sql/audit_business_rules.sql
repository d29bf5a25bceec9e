WITH checked (rule_no, table_name, n_rows, n_violations) AS (
    SELECT 1, 'products', count(*), count(*) FILTER (cogs >= price) FROM products
    UNION ALL SELECT 2, 'shop_orders', count(*),
        count(*) FILTER (order_date < DATE '2012-07-04' OR order_date > DATE '2022-12-31') FROM shop_orders
    UNION ALL SELECT 3, 'shop_orders', count(*), count(*) FILTER (payment_value <= 0) FROM shop_orders
    UNION ALL SELECT 4, 'shop_orders', count(*),
        count(*) - count(*) FILTER (installments IN (1, 2, 3, 6, 12)) FROM shop_orders
    UNION ALL SELECT 5, 'order_items', count(*), count(*) FILTER (quantity <= 0) FROM order_items
    UNION ALL SELECT 6, 'order_items', count(*), count(*) FILTER (unit_price <= 0) FROM order_items
    UNION ALL SELECT 7, 'order_items', count(*), count(*) FILTER (discount_amount < 0) FROM order_items
    UNION ALL SELECT 8, 'shipments', count(*), count(*) FILTER (delivery_date < ship_date) FROM shipments
    UNION ALL SELECT 9, 'product_returns', count(*), count(*) FILTER (refund_amount < 0) FROM product_returns
    UNION ALL SELECT 10, 'product_returns', count(*), count(*) FILTER (return_quantity <= 0) FROM product_returns
    UNION ALL SELECT 11, 'reviews', count(*), count(*) - count(*) FILTER (rating BETWEEN 1 AND 5) FROM reviews
    UNION ALL SELECT 12, 'inventory', count(*), count(*) - count(*) FILTER (fill_rate BETWEEN 0 AND 1) FROM inventory
    UNION ALL SELECT 13, 'inventory', count(*),
        count(*) - count(*) FILTER (sell_through_rate BETWEEN 0 AND 1) FROM inventory
    UNION ALL SELECT 14, 'web_traffic', count(*),
        count(*) - count(*) FILTER (bounce_rate BETWEEN 0 AND 1) FROM web_traffic
    UNION ALL SELECT 15, 'daily_ledger', count(*), count(*) FILTER (revenue < cogs) FROM daily_ledger
)
SELECT *, n_violations = 0 AS passed FROM checked

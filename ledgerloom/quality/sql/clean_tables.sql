-- uses: signup_days
WITH product_margins AS (SELECT round_even((price - cogs) * 1e4 / nullif(price, 0), 0) / 1e4 AS rate FROM products),
ledger_margins AS (SELECT round_even((revenue - cogs) * 1e4 / nullif(revenue, 0), 0) / 1e4 AS rate FROM daily_ledger),
measured (table_name, column_name, n_rows, n_filled, total) AS (
    SELECT 'products', 'size', count(*), count(*) FILTER (size IN ('S', 'M', 'L', 'XL')), NULL::DOUBLE FROM products
    UNION ALL SELECT 'products', 'gross_margin', count(*), count(rate), sum(rate) FROM product_margins
    UNION ALL SELECT 'shop_customers', 'age_group', count(*),
        count(*) FILTER (age_group IN ('18-24', '25-34', '35-44', '45-54', '55+')), NULL FROM shop_customers
    UNION ALL SELECT 'shop_customers', 'signup_date', count(*), count(signup_day), NULL FROM signup_days
    UNION ALL SELECT 'shop_orders', 'order_status', count(*),
        count(*) FILTER (order_status IN ('created', 'paid', 'shipped', 'delivered', 'returned', 'cancelled')), NULL
        FROM shop_orders
    UNION ALL SELECT 'order_items', 'line_revenue', count(*), count(*),
        sum(quantity * unit_price::DECIMAL(28, 4) - coalesce(discount_amount, 0)) FROM order_items
    UNION ALL SELECT 'order_items', 'promo_stack_count', count(*), count(*),
        sum((promo_id IS NOT NULL)::INT + (promo_id_2 IS NOT NULL)::INT) FROM order_items
    UNION ALL SELECT 'shipments', 'shipping_fee', count(*), count(*), sum(coalesce(shipping_fee, 0)) FROM shipments
    UNION ALL SELECT 'shipments', 'days_to_deliver', count(*), count(delivery_date - ship_date),
        sum(delivery_date - ship_date) FROM shipments
    UNION ALL SELECT 'promotions', 'min_order_value', count(*), count(*),
        sum(coalesce(min_order_value, 0)) FROM promotions
    UNION ALL SELECT 'promotions', 'applicable_category', count(*), count(*), NULL FROM promotions
    UNION ALL SELECT 'promotions', 'duration_days', count(*), count(*), sum(end_date - start_date) FROM promotions
    UNION ALL SELECT 'reviews', 'sentiment', count(*), count(*) FILTER (rating BETWEEN 1 AND 5), NULL FROM reviews
    UNION ALL SELECT 'daily_ledger', 'margin_rate', count(*), count(rate), sum(rate) FROM ledger_margins
)
SELECT table_name, column_name, n_rows, n_rows - n_filled AS n_null, total FROM measured

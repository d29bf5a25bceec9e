WITH links (child_table, child_column, parent_table) AS (
    VALUES
        ('order_items', 'order_id', 'shop_orders'), ('order_items', 'product_id', 'products'),
        ('order_items', 'promo_id', 'promotions'), ('order_items', 'promo_id_2', 'promotions'),
        ('shop_orders', 'customer_id', 'shop_customers'), ('shop_orders', 'zip', 'zip_areas'),
        ('shop_customers', 'zip', 'zip_areas'), ('shipments', 'order_id', 'shop_orders'),
        ('product_returns', 'order_id', 'shop_orders'), ('product_returns', 'product_id', 'products'),
        ('reviews', 'order_id', 'shop_orders'), ('reviews', 'product_id', 'products'),
        ('reviews', 'customer_id', 'shop_customers'), ('inventory', 'product_id', 'products')
),
children (child_table, child_column, child_key) AS (
    SELECT 'order_items', 'order_id', order_id::TEXT FROM order_items
    UNION ALL SELECT 'order_items', 'product_id', product_id::TEXT FROM order_items
    UNION ALL SELECT 'order_items', 'promo_id', promo_id FROM order_items
    UNION ALL SELECT 'order_items', 'promo_id_2', promo_id_2 FROM order_items
    UNION ALL SELECT 'shop_orders', 'customer_id', customer_id::TEXT FROM shop_orders
    UNION ALL SELECT 'shop_orders', 'zip', zip FROM shop_orders
    UNION ALL SELECT 'shop_customers', 'zip', zip FROM shop_customers
    UNION ALL SELECT 'shipments', 'order_id', order_id::TEXT FROM shipments
    UNION ALL SELECT 'product_returns', 'order_id', order_id::TEXT FROM product_returns
    UNION ALL SELECT 'product_returns', 'product_id', product_id::TEXT FROM product_returns
    UNION ALL SELECT 'reviews', 'order_id', order_id::TEXT FROM reviews
    UNION ALL SELECT 'reviews', 'product_id', product_id::TEXT FROM reviews
    UNION ALL SELECT 'reviews', 'customer_id', customer_id::TEXT FROM reviews
    UNION ALL SELECT 'inventory', 'product_id', product_id::TEXT FROM inventory
),
parents (owner, parent_key) AS (
    SELECT 'shop_orders', order_id::TEXT FROM shop_orders
    UNION SELECT 'products', product_id::TEXT FROM products
    UNION SELECT 'promotions', promo_id FROM promotions
    UNION SELECT 'shop_customers', customer_id::TEXT FROM shop_customers
    UNION SELECT 'zip_areas', zip FROM zip_areas
),
counted AS (
    SELECT
        l.child_table, l.child_column, l.parent_table,
        count(c.child_table) AS n_rows,
        count(c.child_table) - count(child_key) AS n_null,
        count(child_key) - count(parent_key) AS n_orphans,
        count(DISTINCT child_key) AS n_keys
    FROM links l
    LEFT JOIN children c ON c.child_table = l.child_table AND c.child_column = l.child_column
    LEFT JOIN parents ON owner = l.parent_table AND parent_key = child_key
    GROUP BY ALL
)
SELECT
    * EXCLUDE (n_keys),
    coalesce(100 * n_null / nullif(n_rows, 0), 0) AS null_pct,
    coalesce(100 * n_orphans / nullif(n_rows - n_null, 0), 0) AS orphan_pct,
    CASE WHEN child_table = 'shipments' THEN n_rows - n_keys END AS n_duplicate_keys,
    CASE
        WHEN n_orphans > 0 THEN 'orphans'
        WHEN n_null > 0 AND parent_table <> 'promotions' THEN 'unexpected_nulls'
        ELSE 'clean'
    END AS status
FROM counted

-- uses: filled_cells, signup_days
WITH distinct_rows (table_name, n_distinct) AS (
    SELECT 'shop_orders', count(*) FROM (SELECT DISTINCT * FROM shop_orders)
    UNION ALL SELECT 'order_items', count(*) FROM (SELECT DISTINCT * FROM order_items)
    UNION ALL SELECT 'products', count(*) FROM (SELECT DISTINCT * FROM products)
    UNION ALL SELECT 'shop_customers', count(*) FROM (SELECT DISTINCT * FROM shop_customers)
    UNION ALL SELECT 'zip_areas', count(*) FROM (SELECT DISTINCT * FROM zip_areas)
    UNION ALL SELECT 'promotions', count(*) FROM (SELECT DISTINCT * FROM promotions)
    UNION ALL SELECT 'shipments', count(*) FROM (SELECT DISTINCT * FROM shipments)
    UNION ALL SELECT 'product_returns', count(*) FROM (SELECT DISTINCT * FROM product_returns)
    UNION ALL SELECT 'reviews', count(*) FROM (SELECT DISTINCT * FROM reviews)
    UNION ALL SELECT 'inventory', count(*) FROM (SELECT DISTINCT * FROM inventory)
    UNION ALL SELECT 'web_traffic', count(*) FROM (SELECT DISTINCT * FROM web_traffic)
    UNION ALL SELECT 'daily_ledger', count(*) FROM (SELECT DISTINCT * FROM daily_ledger)
),
dates (table_name, day) AS (
    SELECT 'shop_orders', unnest([order_date, loaded_at::DATE]) FROM shop_orders
    UNION ALL SELECT 'shop_customers', signup_day FROM signup_days
    UNION ALL SELECT 'promotions', unnest([start_date, end_date]) FROM promotions
    UNION ALL SELECT 'shipments', unnest([ship_date, delivery_date]) FROM shipments
    UNION ALL SELECT 'product_returns', return_date FROM product_returns
    UNION ALL SELECT 'reviews', review_date FROM reviews
    UNION ALL SELECT 'inventory', snapshot_date FROM inventory
    UNION ALL SELECT 'web_traffic', traffic_date FROM web_traffic
    UNION ALL SELECT 'daily_ledger', ledger_date FROM daily_ledger
),
spans AS (SELECT table_name, min(day) AS first_date, max(day) AS last_date FROM dates GROUP BY ALL),
shapes AS (
    SELECT
        table_name,
        n_rows,
        count(*)::INT AS n_columns,
        list(column_name ORDER BY n_filled, column_name) FILTER (n_filled < n_rows) AS with_nulls
    FROM filled_cells
    GROUP BY ALL
)
SELECT
    table_name, n_rows, n_columns, first_date, last_date,
    coalesce(len(with_nulls), 0)::INT AS n_columns_with_nulls,
    coalesce(array_to_string(with_nulls[:3], ','), 'Clean') AS top_null_columns,
    n_rows - n_distinct AS n_duplicate_rows
FROM shapes
JOIN distinct_rows USING (table_name)
LEFT JOIN spans USING (table_name)

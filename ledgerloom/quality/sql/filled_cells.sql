WITH counted AS (
    SELECT 'shop_orders' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM shop_orders
    UNION ALL BY NAME SELECT 'order_items' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM order_items
    UNION ALL BY NAME SELECT 'products' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM products
    UNION ALL BY NAME SELECT 'shop_customers' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM shop_customers
    UNION ALL BY NAME SELECT 'zip_areas' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM zip_areas
    UNION ALL BY NAME SELECT 'promotions' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM promotions
    UNION ALL BY NAME SELECT 'shipments' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM shipments
    UNION ALL BY NAME SELECT 'product_returns' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM product_returns
    UNION ALL BY NAME SELECT 'reviews' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM reviews
    UNION ALL BY NAME SELECT 'inventory' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM inventory
    UNION ALL BY NAME SELECT 'web_traffic' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM web_traffic
    UNION ALL BY NAME SELECT 'daily_ledger' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM daily_ledger
)
SELECT * FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME column_name VALUE n_filled)

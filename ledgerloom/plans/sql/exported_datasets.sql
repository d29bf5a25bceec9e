-- uses: daily_series, chronological_split, purchase_history, stockout_dataset
WITH measured (dataset, n_rows, first_date, last_date, n_positive) AS (
    SELECT 'daily_sales', count(*), min(order_date), max(order_date), NULL FROM daily_series
    UNION ALL SELECT 'ts_all', count(*), min(order_date), max(order_date), NULL FROM daily_series
    UNION ALL SELECT 'ts_' || split_name, count(order_date), min(order_date), max(order_date), NULL
        FROM (SELECT unnest(['train', 'val', 'test']) AS split_name)
        LEFT JOIN chronological_split USING (split_name)
        GROUP BY split_name
    UNION ALL SELECT 'cust_all', count(*), NULL, NULL, count(*) FILTER (bought_later = 1) FROM purchase_history
    UNION ALL SELECT 'cust_' || split_name, count(customer_id), NULL, NULL, count(*) FILTER (bought_later = 1)
        FROM (SELECT unnest(['train', 'test']) AS split_name)
        LEFT JOIN purchase_history USING (split_name)
        GROUP BY split_name
    UNION ALL SELECT 'product_all', count(*), NULL, NULL, count(*) FILTER (stockout_risk = 1) FROM stockout_dataset
)
SELECT
    *,
    n_positive / nullif(n_rows, 0) AS positive_rate,
    (n_rows - n_positive) / greatest(n_positive, 1) AS class_weight,
    (n_rows - n_positive) / greatest(n_positive, 1) > 3 AS is_imbalanced
FROM measured

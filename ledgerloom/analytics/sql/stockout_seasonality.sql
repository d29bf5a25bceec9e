SELECT
    coalesce(p.category, 'Unknown') AS category,
    month(snapshot_date)::INT AS month_no,
    count(*) AS n_snapshots,
    avg(stockout_days) AS avg_stockout_days,
    avg(stockout_flag) AS stockout_rate
FROM inventory
LEFT JOIN products p USING (product_id)
WHERE snapshot_date IS NOT NULL
GROUP BY 1, 2

SELECT
    product_id,
    (row_number() OVER (ORDER BY md5(product_id::TEXT || '42'), product_id))::INT AS draw_no,
    count(*) AS n_lines,
    sum(quantity)::BIGINT AS units
FROM order_items
GROUP BY product_id
QUALIFY draw_no <= 800

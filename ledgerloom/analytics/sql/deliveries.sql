SELECT
    s.order_id,
    delivery_date - ship_date AS days,
    z.region,
    (SELECT avg(rating) FROM reviews r WHERE r.order_id = s.order_id) AS rating,
    coalesce((SELECT sum(return_quantity) FROM product_returns r WHERE r.order_id = s.order_id) > 0, false) AS returned
FROM (SELECT DISTINCT * FROM shipments) s
LEFT JOIN shop_orders o ON o.order_id = s.order_id
LEFT JOIN (SELECT DISTINCT * FROM zip_areas) z ON z.zip = o.zip
WHERE delivery_date - ship_date BETWEEN 0 AND 60

-- uses: sold_lines
SELECT
    order_id,
    max(return_quantity) > 0 AS is_returned,
    max(refund_amount)::DOUBLE AS max_refund,
    coalesce((SELECT sum(r.refund_amount) FROM product_returns r WHERE r.order_id = l.order_id), 0)::DOUBLE
        AS total_refund,
    first(category ORDER BY line_seq) FILTER (category IS NOT NULL) AS category,
    sum(net_revenue)::DOUBLE AS net_revenue
FROM sold_lines l
GROUP BY order_id

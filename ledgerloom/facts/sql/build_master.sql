-- uses: sold_lines
SELECT
    l.order_id, l.line_seq, l.product_id, l.store_id, l.order_date, l.customer_id, l.category,
    coalesce(l.acquisition_channel, 'Unknown') AS acquisition_channel,
    coalesce(l.region, 'Unknown') AS region,
    coalesce(l.promo_type, 'None') AS promo_type_p1,
    coalesce(stacked.promo_type, 'None') AS promo_type_p2,
    (SELECT avg(stock_on_hand) FROM inventory v WHERE v.product_id = l.product_id) AS avg_stock_on_hand,
    coalesce(s.delivery_date - s.ship_date, 0)::INT AS days_to_deliver,
    coalesce(s.shipping_fee, 0)::DOUBLE AS shipping_fee,
    l.refund_amount::DOUBLE AS refund_amount,
    l.line_revenue::DOUBLE AS line_revenue,
    l.line_cogs::DOUBLE AS line_cogs,
    l.gross_profit::DOUBLE AS gross_profit,
    l.net_revenue::DOUBLE AS net_revenue,
    l.net_profit::DOUBLE AS net_profit,
    l.refund_amount > 0 AS is_returned
FROM sold_lines l
LEFT JOIN promotions stacked ON stacked.promo_id = l.promo_id_2
LEFT JOIN (SELECT DISTINCT * FROM shipments) s ON s.order_id = l.order_id

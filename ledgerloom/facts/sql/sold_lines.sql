WITH refunds AS (
    SELECT order_id, product_id, sum(refund_amount) AS amount, sum(return_quantity) AS units
    FROM product_returns
    GROUP BY ALL
),
joined AS (
    SELECT
        i.order_id, i.line_seq, i.product_id, i.quantity, i.unit_price, i.promo_id, i.promo_id_2,
        coalesce(i.discount_amount, 0) AS discount_amount,
        i.quantity * i.unit_price::DECIMAL(28, 4) - coalesce(i.discount_amount, 0) AS line_revenue,
        i.quantity * p.cogs::DECIMAL(28, 4) AS line_cogs,
        coalesce(r.amount, 0) AS refund_amount,
        coalesce(r.units, 0) AS return_quantity,
        o.store_id, o.order_date, o.customer_id, o.order_status, o.payment_method, o.device_type, o.loaded_at,
        p.category, p.segment, p.size,
        z.city, z.region, z.district,
        c.gender, c.acquisition_channel,
        CASE WHEN c.age_group IN ('18-24', '25-34', '35-44', '45-54', '55+') THEN c.age_group END AS age_group,
        m.promo_type
    FROM order_items i
    LEFT JOIN refunds r ON r.order_id = i.order_id AND r.product_id = i.product_id
    LEFT JOIN shop_orders o ON o.order_id = i.order_id
    LEFT JOIN products p ON p.product_id = i.product_id
    LEFT JOIN (SELECT DISTINCT * FROM zip_areas) z ON z.zip = o.zip
    LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
    LEFT JOIN promotions m ON m.promo_id = i.promo_id
)
SELECT
    *,
    greatest(line_revenue - refund_amount, 0) AS net_revenue,
    line_revenue - line_cogs AS gross_profit,
    line_revenue - line_cogs - refund_amount AS net_profit
FROM joined

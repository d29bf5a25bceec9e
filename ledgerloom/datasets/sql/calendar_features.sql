-- uses: order_calendar
SELECT order_id, c.*, day_of_week * is_mega_sale AS dow_x_mega_sale, month_no * is_weekend AS month_x_weekend
FROM shop_orders o
JOIN order_calendar c ON c.order_date = o.order_date

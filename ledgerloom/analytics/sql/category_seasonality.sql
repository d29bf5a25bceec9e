-- uses: sold_lines
SELECT
    category,
    sum(net_revenue) FILTER (month(order_date) = 1)::DOUBLE AS m01,
    sum(net_revenue) FILTER (month(order_date) = 2)::DOUBLE AS m02,
    sum(net_revenue) FILTER (month(order_date) = 3)::DOUBLE AS m03,
    sum(net_revenue) FILTER (month(order_date) = 4)::DOUBLE AS m04,
    sum(net_revenue) FILTER (month(order_date) = 5)::DOUBLE AS m05,
    sum(net_revenue) FILTER (month(order_date) = 6)::DOUBLE AS m06,
    sum(net_revenue) FILTER (month(order_date) = 7)::DOUBLE AS m07,
    sum(net_revenue) FILTER (month(order_date) = 8)::DOUBLE AS m08,
    sum(net_revenue) FILTER (month(order_date) = 9)::DOUBLE AS m09,
    sum(net_revenue) FILTER (month(order_date) = 10)::DOUBLE AS m10,
    sum(net_revenue) FILTER (month(order_date) = 11)::DOUBLE AS m11,
    sum(net_revenue) FILTER (month(order_date) = 12)::DOUBLE AS m12
FROM sold_lines
WHERE category IS NOT NULL AND order_date IS NOT NULL
GROUP BY category

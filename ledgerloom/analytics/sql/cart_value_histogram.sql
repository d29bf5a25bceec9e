-- uses: consumer_carts
WITH span AS (SELECT min(ten_thousandths) AS low, max(ten_thousandths) AS high FROM consumer_carts HAVING count(*) > 0),
bins AS (SELECT low, high, unnest(range(1, 51))::INT AS bin_no FROM span)
SELECT
    bin_no,
    (low + (high - low) * (bin_no - 1) / 50) / 10000 AS lower_edge,
    (low + (high - low) * bin_no / 50) / 10000 AS upper_edge,
    count(ten_thousandths) AS n_orders
FROM bins
LEFT JOIN consumer_carts
    ON 50 * (ten_thousandths - low) >= (high - low) * (bin_no - 1)
    AND (bin_no = 50 OR 50 * (ten_thousandths - low) < (high - low) * bin_no)
GROUP BY bin_no, low, high

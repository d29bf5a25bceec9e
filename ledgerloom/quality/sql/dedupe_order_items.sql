SELECT *, count(*) OVER (PARTITION BY order_id, line_seq) AS n_copies
FROM order_items
QUALIFY row_number() OVER (PARTITION BY order_id, line_seq) = 1

-- uses: purchase_history
SELECT customer_id, bought_later AS y, 40 * frequency / (40 * frequency + recency_days + 1) AS score
FROM purchase_history

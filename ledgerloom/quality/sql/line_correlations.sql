-- uses: sold_lines
WITH names AS (
    SELECT ['quantity', 'unit_price', 'discount_amount', 'line_revenue', 'refund_amount', 'net_profit'] AS measures,
        unnest(range(36)) AS cell
),
cells AS (
    SELECT [quantity::DOUBLE, unit_price, discount_amount, line_revenue, refund_amount, net_profit] AS amounts,
        unnest(range(36)) AS cell
    FROM sold_lines
),
pairs AS (SELECT cell, amounts[cell // 6 + 1] AS a, amounts[cell % 6 + 1] AS b FROM cells)
SELECT
    measures[names.cell // 6 + 1] AS measure_a,
    measures[names.cell % 6 + 1] AS measure_b,
    count(a) AS n_pairs,
    CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS correlation
FROM names
LEFT JOIN pairs ON pairs.cell = names.cell AND a IS NOT NULL AND b IS NOT NULL
GROUP BY 1, 2

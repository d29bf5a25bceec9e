-- uses: rfm_measures
WITH cells AS (
    SELECT customer_id, unnest(['r', 'f', 'm']) AS measure, unnest([recency_days, frequency, monetary]) AS x
    FROM rfm_measures
),
sorted AS (SELECT measure, count(*) AS n, list(x ORDER BY x) AS xs FROM cells GROUP BY measure),
steps AS (SELECT *, unnest(range(6)) * (n - 1) AS fifths FROM sorted),
cuts AS (
    SELECT
        measure,
        n,
        list(xs[fifths // 5 + 1] + (xs[(fifths + 4) // 5 + 1] - xs[fifths // 5 + 1]) * (fifths % 5) / 5 ORDER BY fifths)
            AS edges
    FROM steps
    GROUP BY measure, n
),
binned AS (
    SELECT
        customer_id,
        measure,
        CASE
            WHEN list_unique(edges) = 6
                THEN 1 + (x > edges[2])::INT + (x > edges[3])::INT + (x > edges[4])::INT + (x > edges[5])::INT
            WHEN n = 1 THEN 1
            ELSE greatest(1, ceil(5 * (row_number() OVER (PARTITION BY measure ORDER BY x, customer_id) - 1) / (n - 1)))
        END::INT AS bin
    FROM cells
    JOIN cuts USING (measure)
),
scores AS (
    SELECT
        customer_id,
        6 - max(bin) FILTER (measure = 'r') AS r,
        max(bin) FILTER (measure = 'f') AS f,
        max(bin) FILTER (measure = 'm') AS m
    FROM binned
    GROUP BY customer_id
)
SELECT
    customer_id, recency_days, frequency, monetary,
    r AS r_score, f AS f_score, m AS m_score, r + f + m AS rfm_score,
    CASE
        WHEN least(r, f, m) >= 4 THEN 'Champions'
        WHEN least(r, f) >= 3 THEN 'Loyal'
        WHEN r >= 4 AND f <= 2 THEN 'New Customers'
        WHEN r <= 2 AND least(f, m) >= 3 THEN 'At-Risk'
        WHEN r <= 2 AND m >= 3 THEN 'Cant Lose'
        WHEN r = 1 THEN 'Lost'
        ELSE 'Potential'
    END AS segment
FROM rfm_measures
JOIN scores USING (customer_id)

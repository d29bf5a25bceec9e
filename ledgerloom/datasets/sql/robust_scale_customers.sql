-- uses: purchase_history
WITH fitted AS (
    SELECT
        *,
        quantile_cont(recency_days, [0.25, 0.5, 0.75]) FILTER (split_name = 'train') OVER () AS r,
        quantile_cont(frequency, [0.25, 0.5, 0.75]) FILTER (split_name = 'train') OVER () AS f,
        quantile_cont(monetary, [0.25, 0.5, 0.75]) FILTER (split_name = 'train') OVER () AS m,
        quantile_cont(avg_line_value, [0.25, 0.5, 0.75]) FILTER (split_name = 'train') OVER () AS v
    FROM purchase_history
)
SELECT
    customer_id,
    split_name,
    (recency_days - r[2]) / if(r[3] = r[1], 1, r[3] - r[1]) AS recency_scaled,
    (frequency - f[2]) / if(f[3] = f[1], 1, f[3] - f[1]) AS frequency_scaled,
    (monetary - m[2]) / if(m[3] = m[1], 1, m[3] - m[1]) AS monetary_scaled,
    (avg_line_value - v[2]) / if(v[3] = v[1], 1, v[3] - v[1]) AS avg_line_value_scaled
FROM fitted

-- uses: rule_of_thumb_scores
WITH points AS (
    SELECT DISTINCT
        dense_rank() OVER by_score AS point_no,
        score AS threshold,
        count(*) OVER by_score AS n_flagged,
        (sum(y) OVER by_score)::BIGINT AS n_true,
        sum(y) OVER by_score / count(*) OVER by_score AS precision_value,
        coalesce(sum(y) OVER by_score / nullif(sum(y) OVER (), 0), 0) AS recall_value
    FROM rule_of_thumb_scores
    WINDOW by_score AS (ORDER BY score DESC)
),
curve AS (SELECT *, 2 * precision_value * recall_value / (precision_value + recall_value + 1e-9) AS f1 FROM points)
SELECT *, row_number() OVER (ORDER BY f1 DESC, threshold) = 1 AS is_best FROM curve

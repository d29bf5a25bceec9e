-- uses: rule_of_thumb_scores
WITH ranked AS (
    SELECT
        *,
        score > 0.5 AS flagged,
        avg(y) OVER (ORDER BY score DESC) AS precision_here,
        rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS mid_rank
    FROM rule_of_thumb_scores
)
SELECT
    count(*) AS n_customers,
    count(*) FILTER (y = 1) AS n_positive,
    coalesce(avg(y) FILTER (flagged), 0) AS precision_at_half,
    coalesce(avg(flagged::INT) FILTER (y = 1), 0) AS recall_at_half,
    coalesce(2 * sum(y * flagged::INT) / nullif(sum(y + flagged::INT), 0), 0) AS f1_at_half,
    favg(precision_here) FILTER (y = 1) AS average_precision,
    (avg(mid_rank) FILTER (y = 1) - (sum(y) + 1) / 2) / nullif(sum(1 - y), 0) AS roc_auc,
    favg(-ln(if(y = 1, score, 1 - score))) AS log_loss
FROM ranked

-- uses: rfm_scores
SELECT
    segment,
    count(*) AS n_customers,
    fsum(monetary) AS total_revenue,
    avg(recency_days) AS avg_recency_days,
    avg(frequency) AS avg_frequency,
    favg(monetary) AS avg_monetary,
    100 * fsum(monetary) / nullif(sum(fsum(monetary)) OVER (), 0) AS revenue_share_pct,
    100 * count(*) / sum(count(*)) OVER () AS customer_share_pct,
    100 * sum(if(segment IN ('Champions', 'At-Risk'), count(*), 0)) OVER () / sum(count(*)) OVER () AS focus_share_pct,
    CASE segment
        WHEN 'Champions' THEN 'Reward with early access and ask for referrals'
        WHEN 'Loyal' THEN 'Grow the basket with bundles and loyalty points'
        WHEN 'New Customers' THEN 'Earn a second order with a welcome series'
        WHEN 'At-Risk' THEN 'Win back with a personal, time-limited offer'
        WHEN 'Cant Lose' THEN 'Get in touch directly and find out why they left'
        WHEN 'Lost' THEN 'Keep to low-cost automated reminders'
        ELSE 'Nudge with recommendations from past orders'
    END AS recommendation
FROM rfm_scores
GROUP BY segment

SELECT
    store_id,
    traffic_date AS order_date,
    sum(sessions)::BIGINT AS sessions,
    avg(nullif(bounce_rate, 'NaN')) AS bounce,
    avg(nullif(avg_session_duration_sec, 'NaN')) AS duration
FROM web_traffic
GROUP BY 1, 2

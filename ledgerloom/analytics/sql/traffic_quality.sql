WITH visits AS (SELECT traffic_source, sessions, nullif(bounce_rate, 'NaN') AS bounce FROM web_traffic),
sources AS (
    SELECT
        traffic_source,
        sum(sessions)::BIGINT AS total_sessions,
        favg(bounce) AS avg_bounce_rate,
        favg((1 - least(greatest(bounce, 0), 100) / (SELECT if(max(bounce) > 1, 100, 1) FROM visits)) * 0.05)
            FILTER (bounce IS NOT NULL) AS avg_conversion_rate
    FROM visits
    WHERE traffic_source IS NOT NULL
    GROUP BY traffic_source
)
SELECT
    *,
    avg_bounce_rate IS NOT NULL
        AND row_number() OVER (ORDER BY avg_bounce_rate NULLS LAST, traffic_source) = 1 AS is_lowest_bounce
FROM sources

SELECT
    country,
    count(*) AS frequency,
    count(*) FILTER (mag >= 6) AS red_alerts,
    favg(mag) AS avg_magnitude,
    frequency * avg_magnitude AS activity_score
FROM {{stream_latest_event_state}}
GROUP BY country

WITH copies AS (
    SELECT *, time_bucket(INTERVAL 6 HOURS, time) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM {{timely_reports}}
)
SELECT
    window_start,
    window_start + INTERVAL 24 HOURS AS window_end,
    coalesce(country, 'Unknown') AS country,
    count(DISTINCT id) AS events,
    max(mag) AS max_mag
FROM copies
GROUP BY ALL

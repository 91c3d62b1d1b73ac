WITH fresh AS (
    SELECT id, time, updated, true AS reloaded FROM {{feed_events}} WHERE year(time) = 2024
),
kept AS (
    SELECT id, time, updated, false AS reloaded
    FROM raw_quakes AS stored
    ANTI JOIN fresh ON date_trunc('month', fresh.time) = date_trunc('month', stored.time)
)
SELECT
    year(time)::INTEGER AS year,
    month(time)::INTEGER AS month,
    count(*) AS quakes,
    count(DISTINCT id) AS events,
    max(updated) AS last_updated,
    reloaded
FROM (FROM fresh UNION ALL FROM kept)
GROUP BY ALL

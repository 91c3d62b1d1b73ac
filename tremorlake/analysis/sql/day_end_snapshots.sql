WITH days AS (
    SELECT unnest(range(DATE '2024-12-31', DATE '2026-01-01', INTERVAL 1 DAY))::DATE AS day
),
versions AS (
    SELECT DISTINCT ON (day, id) day, id, status, {{magnitude_category}} AS category
    FROM days
    JOIN (FROM {{update_messages}} WHERE has_properties) ON received_at::DATE <= day
    ORDER BY updated DESC NULLS LAST, message_id DESC
),
snapshots AS (FROM versions WHERE status IS DISTINCT FROM 'deleted'),
steps AS (
    FROM (SELECT day, id, category AS now FROM snapshots)
    FULL JOIN (SELECT day + 1 AS day, id, category AS was FROM snapshots) USING (day, id)
)
SELECT
    day,
    name AS magnitude_category,
    count(*) FILTER (now = name) AS events,
    count(*) FILTER (now = name AND was IS NULL) AS added,
    count(*) FILTER (now = name AND was != name) AS moved_in,
    count(*) FILTER (was = name AND now != name) AS moved_out,
    count(*) FILTER (was = name AND now IS NULL) AS withdrawn
FROM (SELECT day, unnest(['Destructive', 'Strong', 'Moderate', 'Minor']) AS name FROM days)
LEFT JOIN steps USING (day)
WHERE year(day) = 2025
GROUP BY ALL

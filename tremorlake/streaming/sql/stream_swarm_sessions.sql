WITH placed AS (
    SELECT *, floor(latitude)::INTEGER AS lat_cell, floor(longitude)::INTEGER AS lon_cell
    FROM {{timely_reports}}
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
),
paused AS (
    SELECT
        *,
        time - INTERVAL 6 HOURS > lag(time) OVER (PARTITION BY lat_cell, lon_cell ORDER BY time)
            AS follows_pause
    FROM placed
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (follows_pause) OVER (PARTITION BY lat_cell, lon_cell ORDER BY time)
            AS pauses
    FROM paused
)
SELECT
    lat_cell,
    lon_cell,
    min(time) AS first_time,
    max(time) AS last_time,
    count(DISTINCT id) AS events,
    max(mag) AS max_mag
FROM numbered
GROUP BY lat_cell, lon_cell, pauses
HAVING events >= 3

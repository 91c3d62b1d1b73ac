WITH events AS {{located_events}},
neighbours AS (
    SELECT a.id, b.mag AS smaller_mag, (b.t - a.t) / 1e6 AS delay
    FROM events AS a
    JOIN events AS b ON b.time BETWEEN a.time - INTERVAL 7 DAYS AND a.time + INTERVAL 7 DAYS
    WHERE a.mag >= 6 AND b.mag < a.mag AND {{km_from_a_to_b}} <= 50
)
SELECT
    id,
    time,
    mag,
    count(*) FILTER (delay < 0) AS foreshocks,
    count(*) FILTER (delay > 0) AS aftershocks,
    max(smaller_mag) FILTER (delay > 0) AS largest_aftershock,
    min(delay) FILTER (delay > 0) AS first_aftershock_seconds
FROM events
LEFT JOIN neighbours USING (id)
WHERE mag >= 6
GROUP BY ALL

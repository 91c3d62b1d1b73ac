WITH events AS MATERIALIZED (FROM {{located_events}}),
precedents AS (
    SELECT DISTINCT ON (a.id)
        a.id, b.id AS previous_id, b.mag AS previous_mag, (a.t - b.t) / 86400e6 AS days_since
    FROM events a
    JOIN events b ON b.latitude BETWEEN a.latitude - 1 AND a.latitude + 1
    WHERE b.t < a.t AND b.mag >= a.mag AND {{km_from_a_to_b}} <= 100
    ORDER BY b.t DESC, b.mag DESC, b.id
)
SELECT id, time, mag, previous_id, previous_mag, days_since
FROM events
LEFT JOIN precedents USING (id)

WITH events AS (SELECT *, row_number() OVER (ORDER BY t, id) AS turn FROM {{located_events}})
SELECT
    a.id AS first_id,
    b.id AS second_id,
    a.time AS first_time,
    (b.t - a.t) / 1e6 AS seconds_apart,
    {{km_from_a_to_b}} AS distance_km
FROM events AS a
JOIN events AS b ON b.turn = a.turn + 1
WHERE seconds_apart <= 3600 AND distance_km <= 50

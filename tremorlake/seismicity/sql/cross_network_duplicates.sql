WITH events AS {{located_events}}
SELECT
    a.id AS id_a,
    b.id AS id_b,
    abs(b.t - a.t) / 1e6 AS seconds_apart,
    {{km_from_a_to_b}} AS distance_km
FROM events AS a
JOIN events AS b ON b.t BETWEEN a.t - 16_000_000 AND a.t + 16_000_000
WHERE least(a.id, b.id) = a.id AND lower(a.net) <> lower(b.net) AND distance_km <= 100

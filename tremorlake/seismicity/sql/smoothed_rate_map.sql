WITH sources AS (
    SELECT
        least(floor(2 * latitude), 179) / 2 + 0.25 AS latitude,
        floor(2 * if(longitude = 180, -180, longitude)) / 2 + 0.25 AS longitude,
        count(*) AS events
    FROM {{located_events}}
    WHERE mag >= 4.5 AND year(time) BETWEEN 2020 AND 2025
    GROUP BY ALL
),
cells AS (
    SELECT north / 2 + 0.25 AS latitude, unnest(range(-360, 360)) / 2 + 0.25 AS longitude
    FROM range(-180, 180) AS grid (north)
),
weighted AS (
    SELECT
        a AS source,
        b.*,
        {{km_from_a_to_b}} AS km,
        exp(-0.5 * (km / 50) ** 2) * cos(radians(b.latitude)) AS weight
    FROM sources AS a
    JOIN cells AS b ON b.latitude BETWEEN a.latitude - 1.5 AND a.latitude + 1.5
),
shares AS (
    SELECT *, source.events * weight / sum(weight) OVER (PARTITION BY source) AS events
    FROM weighted
    WHERE km <= 150
)
SELECT latitude, longitude, sum(events) / 6 AS events_per_year
FROM shares
GROUP BY ALL

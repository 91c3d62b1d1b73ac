WITH placed AS (
    SELECT
        *,
        {{country_of_place}} AS country,
        [floor(latitude / 5)::INTEGER, floor(longitude / 5)::INTEGER] AS square
    FROM {{raw_catalogue}}
    WHERE abs(latitude) <= 180 AND abs(longitude) <= 180
),
counted AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY country, square) AS rows_here,
        (
            SELECT count(*)
            FROM placed AS other
            WHERE other.country = placed.country AND other.square = list_reverse(placed.square)
        ) AS rows_if_swapped
    FROM placed
)
SELECT id, time, country, latitude, longitude, rows_here, rows_if_swapped
FROM counted
WHERE abs(longitude) <= 90 AND rows_if_swapped >= 20 * rows_here

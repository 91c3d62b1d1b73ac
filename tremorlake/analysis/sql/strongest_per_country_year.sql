WITH events AS (
    SELECT country, year, id, max(mag) AS mag
    FROM {{cleaned_catalogue}}
    WHERE time IS NOT NULL AND mag IS NOT NULL
    GROUP BY ALL
)
SELECT
    country,
    year,
    (row_number() OVER (PARTITION BY country, year ORDER BY mag DESC, id))::INTEGER AS position,
    id,
    mag
FROM events
QUALIFY position <= 3

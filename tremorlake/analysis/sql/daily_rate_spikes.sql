WITH days AS (
    SELECT country, time::DATE AS day, count(*) AS quakes, max(mag) AS max_mag
    FROM {{cleaned_catalogue}}
    WHERE time IS NOT NULL
    GROUP BY country, time::DATE
)
SELECT
    today.country,
    today.day,
    today.quakes,
    coalesce(sum(earlier.quakes), 0)::BIGINT AS previous_30_days,
    today.max_mag
FROM days AS today
LEFT JOIN days AS earlier
    ON earlier.country = today.country AND today.day - earlier.day BETWEEN 1 AND 30
WHERE today.quakes >= 5
GROUP BY today.country, today.day, today.quakes, today.max_mag
HAVING 6 * today.quakes > previous_30_days

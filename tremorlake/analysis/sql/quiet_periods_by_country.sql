WITH instants AS (
    SELECT DISTINCT country, time FROM {{cleaned_catalogue}} WHERE year BETWEEN 2020 AND 2025
),
waits AS (
    SELECT
        *,
        (epoch_us(lead(time) OVER (PARTITION BY country ORDER BY time)) - epoch_us(time)) / 1e6
            AS seconds
    FROM instants
)
SELECT
    country,
    count(*) AS waits,
    median(seconds) AS median_wait_seconds,
    max(seconds) AS longest_wait_seconds,
    first(time ORDER BY seconds DESC, time) AS longest_wait_start
FROM waits
WHERE seconds IS NOT NULL
GROUP BY country

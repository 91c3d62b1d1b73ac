WITH years AS (SELECT year, count(*) AS total_quakes FROM {{cleaned_catalogue}} GROUP BY ALL),
pairs AS (
    SELECT
        *,
        (SELECT total_quakes FROM years AS earlier WHERE earlier.year = years.year - 1) AS previous
    FROM years
)
SELECT
    year,
    total_quakes,
    previous AS previous_year_quakes,
    round(100 * (total_quakes / previous - 1) + sign(total_quakes - previous) * 1e-9, 2)
        AS growth_rate_percentage
FROM pairs
ORDER BY year NULLS FIRST

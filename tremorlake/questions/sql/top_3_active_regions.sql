WITH regions AS (
    SELECT country, count(*) AS frequency, favg(mag) AS mean FROM {{cleaned_catalogue}} GROUP BY ALL
)
SELECT
    country,
    frequency,
    round(mean + sign(mean) * 1e-9, 2) AS avg_magnitude,
    round(frequency * mean + sign(mean) * 1e-9, 2) AS seismic_activity_score
FROM regions
ORDER BY seismic_activity_score DESC NULLS LAST, country
LIMIT 3

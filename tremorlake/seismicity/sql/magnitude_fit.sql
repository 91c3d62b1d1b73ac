-- The magnitude-frequency law of each `subject` in `rated`, which the calling statement defines.
WITH rounded AS (
    SELECT subject, round(mag::DECIMAL(4, 2), 1) AS mag FROM rated WHERE mag BETWEEN 0 AND 10
),
peaks AS (
    SELECT DISTINCT ON (subject) subject, mag AS peak
    FROM rounded
    GROUP BY subject, mag
    ORDER BY count(*) DESC, mag
)
SELECT
    subject,
    peak::DOUBLE AS completeness_mag,
    count(*) AS quakes_used,
    avg(mag) AS mean_mag,
    log10(exp(1)) / (mean_mag - completeness_mag + 0.05) AS b_value,
    log10(quakes_used) + b_value * completeness_mag AS a_value
FROM rounded
JOIN peaks USING (subject)
WHERE mag >= peak
GROUP BY subject, peak
HAVING quakes_used >= 50

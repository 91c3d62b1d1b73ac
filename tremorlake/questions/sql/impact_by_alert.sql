-- Each impact level with the magnitude that it starts at.
WITH levels (derived_alert_level, from_mag) AS (
    VALUES
        ('Red (High Alert)', 7.0),
        ('Orange (Moderate)', 5.5),
        ('Yellow (Low)', 4.0),
        ('Green (Minor)', '-Infinity'::DOUBLE)
)
SELECT derived_alert_level, avg(sig) AS average_impact_score
FROM {{raw_catalogue}}
ASOF JOIN levels ON coalesce(mag, 0) >= from_mag
GROUP BY ALL
ORDER BY average_impact_score DESC NULLS LAST, derived_alert_level

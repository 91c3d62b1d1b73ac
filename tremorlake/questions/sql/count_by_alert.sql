-- Each alert level with the magnitude that it starts at.
WITH levels (alert_level, from_mag) AS (
    VALUES ('red', 6), ('orange', 5), ('yellow', 4), ('green', '-Infinity'::DOUBLE)
)
SELECT alert_level, count(*) AS total_earthquakes
FROM {{raw_catalogue}}
ASOF JOIN levels ON coalesce(mag, 0) >= from_mag
GROUP BY ALL
ORDER BY total_earthquakes DESC, alert_level

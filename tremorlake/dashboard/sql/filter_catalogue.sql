SELECT id, time, place, country, latitude, longitude, depth_km, mag
FROM {{cleaned_catalogue}}
WHERE country IN ('Thirmoplo', 'Kríntrefra', 'Unknown')
    AND year IN (2022, 2024)
    AND mag BETWEEN 4.5 AND 7
    AND depth_km BETWEEN 0 AND 70

SELECT id, place, mag, depth_km
FROM {{cleaned_catalogue}}
WHERE depth_km < 50 AND mag > 7.5

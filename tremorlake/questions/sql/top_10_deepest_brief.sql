SELECT id, place, depth_km, country
FROM {{cleaned_catalogue}}
ORDER BY depth_km DESC NULLS LAST, id, place
LIMIT 10

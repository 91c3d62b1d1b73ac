SELECT id, place, mag, depth_km, gap, rms, time
FROM {{cleaned_catalogue}}
WHERE rms IS NOT NULL
ORDER BY gap DESC, rms DESC, id, place, mag NULLS LAST, depth_km NULLS LAST, time NULLS LAST
LIMIT 20

FROM {{cleaned_catalogue}}
ORDER BY depth_km DESC NULLS LAST, COLUMNS(*) NULLS LAST
LIMIT 10

SELECT id, place, mag, country
FROM {{cleaned_catalogue}}
ORDER BY mag DESC NULLS LAST, id, place
LIMIT 10

SELECT place, mag, sig AS impact_score, country
FROM {{cleaned_catalogue}}
ORDER BY sig DESC NULLS LAST, id, place, mag NULLS LAST
LIMIT 5

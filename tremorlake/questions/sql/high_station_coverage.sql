SELECT id, place, mag, nst, time
FROM {{cleaned_catalogue}}
WHERE nst > 50

WITH rated AS (SELECT country AS subject, mag FROM {{cleaned_catalogue}})
SELECT subject AS country, * EXCLUDE (subject) FROM {{magnitude_fit}}

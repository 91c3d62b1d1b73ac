SELECT year, count(*) AS total
FROM {{cleaned_catalogue}}
GROUP BY ALL
ORDER BY total DESC, year NULLS LAST
LIMIT 1

SELECT year, count(*) AS tsunami_count
FROM {{cleaned_catalogue}}
WHERE tsunami = 1
GROUP BY ALL
ORDER BY year NULLS FIRST

SELECT country, favg(mag) AS average_magnitude, count(*) AS quake_count
FROM {{cleaned_catalogue}}
WHERE year >= 2021
GROUP BY country
HAVING count(*) > 5
ORDER BY round(average_magnitude, 9) DESC NULLS LAST, country
LIMIT 5

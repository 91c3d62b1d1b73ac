SELECT day_of_week, count(*) AS total_earthquakes
FROM {{cleaned_catalogue}}
GROUP BY ALL
ORDER BY total_earthquakes DESC, day_of_week NULLS LAST
LIMIT 1

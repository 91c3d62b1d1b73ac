SELECT hour(time)::INTEGER AS hour_of_day, count(*) AS total_earthquakes
FROM raw_quakes
GROUP BY ALL
ORDER BY hour_of_day NULLS FIRST

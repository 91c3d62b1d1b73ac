SELECT country, favg(mag) AS average_magnitude, count(*) AS quake_count
FROM {{cleaned_catalogue}}
WHERE country IN (
        'Thirmoplo', 'Quoumlaemath', 'Komhourkro', 'Zhoulmensoth', 'Samtrorbroth', 'Ramnathvouth',
        'Unknown'
    )
    AND year IN (2020, 2021, 2023, 2025)
    AND mag BETWEEN 3 AND 7
    AND depth_km BETWEEN 0 AND 70
    AND time >= '2021-07-01'
GROUP BY country
HAVING count(*) > 5
ORDER BY round(average_magnitude, 9) DESC, country
LIMIT 5

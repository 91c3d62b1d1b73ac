SELECT country, favg(depth_km) AS avg_depth
FROM {{cleaned_catalogue}}
WHERE abs(latitude) <= 5
GROUP BY ALL

SELECT
    country,
    count(*) FILTER (depth_km < 70) AS shallow_quakes,
    count(*) FILTER (depth_km > 300) AS deep_quakes,
    shallow_quakes / nullif(deep_quakes, 0) AS shallow_deep_ratio
FROM {{cleaned_catalogue}}
GROUP BY country
ORDER BY shallow_deep_ratio DESC NULLS LAST, country

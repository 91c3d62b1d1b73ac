SELECT
    concat_ws(
        ',',
        if(grouping(country) = 0, 'country', NULL),
        if(grouping(year) = 0, 'year', NULL),
        if(grouping(depth_category) = 0, 'depth_category', NULL),
        if(grouping(magnitude_category) = 0, 'magnitude_category', NULL),
        if(grouping(country, year, depth_category, magnitude_category) = 15, 'all', NULL)
    ) AS grouped_by,
    country,
    year,
    depth_category,
    magnitude_category,
    count(*) AS quakes,
    count(*) FILTER (tsunami = 1) AS tsunamis,
    favg(mag) AS avg_mag,
    max(mag) AS max_mag
FROM {{cleaned_catalogue}}
GROUP BY CUBE (country, year, depth_category, magnitude_category)
HAVING count(*) > 0

SELECT
    country,
    count(*) AS quakes,
    count(*) / sum(count(*)) OVER () AS share,
    count(*) FILTER (magnitude_category = 'Minor') AS minor,
    count(*) FILTER (magnitude_category = 'Moderate') AS moderate,
    count(*) FILTER (magnitude_category = 'Strong') AS strong,
    count(*) FILTER (magnitude_category = 'Destructive') AS destructive,
    count(*) FILTER (depth_km > 70) AS deep
FROM {{cleaned_catalogue}}
GROUP BY country

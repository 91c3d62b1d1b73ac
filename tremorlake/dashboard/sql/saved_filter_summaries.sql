WITH filters AS (
    SELECT filter_id, countries, years, if(isnan(COLUMNS('_min|_max')), NULL, COLUMNS('_min|_max'))
    FROM dashboard_filters
)
SELECT
    filter_id,
    count(id) AS quakes,
    count(*) FILTER (tsunami = 1) AS tsunamis,
    favg(mag) AS avg_mag,
    max(mag) AS max_mag
FROM filters
LEFT JOIN {{cleaned_catalogue}}
    ON (coalesce(len(countries), 0) = 0 OR list_contains(countries, country))
    AND (coalesce(len(years), 0) = 0 OR list_contains(years, year))
    AND (mag_min IS NULL OR mag >= mag_min)
    AND (mag_max IS NULL OR mag <= mag_max)
    AND (depth_min IS NULL OR depth_km >= depth_min)
    AND (depth_max IS NULL OR depth_km <= depth_max)
GROUP BY filter_id

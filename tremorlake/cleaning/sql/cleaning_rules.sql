-- The rows of `raw`, which the calling statement defines, filled and labelled.
SELECT
    *,
    {{country_of_place}} AS country,
    if(depth_km > 70, 'Deep', 'shallow') AS depth_category,
    {{magnitude_category}} AS magnitude_category
FROM (
    SELECT * REPLACE (
        coalesce(rms, median(rms) OVER ()) AS rms,
        coalesce(magerror, 0) AS magerror,
        coalesce(magnst, 0) AS magnst,
        coalesce(nst, 0) AS nst,
        coalesce(dmin, 0) AS dmin,
        coalesce(gap, 0) AS gap,
        coalesce(deptherror, 0) AS deptherror,
        coalesce(place, 'Unknown') AS place,
        coalesce(locationsource, 'Unknown') AS locationsource,
        coalesce(magtype, 'Unknown') AS magtype,
        coalesce(magsource, 'Unknown') AS magsource,
        coalesce(net, 'Unknown') AS net,
        coalesce(type, 'Unknown') AS type
    )
    FROM {{with_calendar}}
)

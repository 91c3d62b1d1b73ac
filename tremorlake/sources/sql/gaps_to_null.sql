-- The rows of `stored`, which the calling statement defines, with NaN and empty text as null.
SELECT * REPLACE (
    nullif(ids, '') AS ids,
    nullif(sources, '') AS sources,
    if(isnan(latitude), NULL, latitude) AS latitude,
    if(isnan(longitude), NULL, longitude) AS longitude,
    if(isnan(depth_km), NULL, depth_km) AS depth_km,
    nullif(place, '') AS place,
    nullif(locationsource, '') AS locationsource,
    if(isnan(mag), NULL, mag) AS mag,
    nullif(magtype, '') AS magtype,
    if(isnan(magerror), NULL, magerror) AS magerror,
    if(isnan(magnst), NULL, magnst) AS magnst,
    nullif(magsource, '') AS magsource,
    if(isnan(nst), NULL, nst) AS nst,
    if(isnan(dmin), NULL, dmin) AS dmin,
    if(isnan(rms), NULL, rms) AS rms,
    if(isnan(gap), NULL, gap) AS gap,
    if(isnan(deptherror), NULL, deptherror) AS deptherror,
    nullif(status, '') AS status,
    nullif(net, '') AS net,
    nullif(type, '') AS type,
    nullif(types, '') AS types
)
FROM stored

SELECT
    if(latitude = 90, 89, floor(latitude))::INTEGER AS lat_cell,
    if(longitude = 180, -180, floor(longitude))::INTEGER AS lon_cell,
    count(*) AS quakes,
    favg(depth_km) AS avg_depth_km,
    max(mag) AS max_mag,
    fsum(10 ** (1.5 * mag + 4.8)) AS energy_joules
FROM {{raw_catalogue}}
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
GROUP BY ALL

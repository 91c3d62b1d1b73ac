SELECT
    id,
    time,
    updated,
    concat_ws(
        ',',
        if(time IS NULL, 'missing_time', NULL),
        if(mag IS NULL, 'missing_mag', NULL),
        if(latitude IS NULL OR longitude IS NULL, 'missing_position', NULL),
        if(abs(latitude) > 90 OR abs(longitude) > 180, 'bad_position', NULL),
        if(depth_km < -10 OR depth_km > 800, 'bad_depth', NULL),
        if(gap < 0 OR gap > 360, 'bad_gap', NULL),
        if(updated < time, 'updated_before_time', NULL),
        if(year(time) NOT BETWEEN 2020 AND 2025, 'outside_years', NULL),
        if(mag < 2.5, 'below_min_mag', NULL)
    ) AS reasons
FROM {{raw_catalogue}}
WHERE reasons <> ''

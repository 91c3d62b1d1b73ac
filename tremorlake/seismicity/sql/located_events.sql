-- Each id's latest row among those with a time, a magnitude and a possible position.
SELECT DISTINCT ON (id) id, time, epoch_us(time) AS t, mag, latitude, longitude, net
FROM {{raw_catalogue}}
WHERE time IS NOT NULL AND mag IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
ORDER BY
    updated DESC NULLS LAST, time DESC, mag DESC, latitude DESC, longitude DESC, net DESC NULLS LAST

SELECT
    date_trunc('hour', time) AS window_start,
    coalesce(net, 'Unknown') AS net,
    count(*) AS messages,
    count(DISTINCT id) AS events,
    max(mag) AS max_mag
FROM {{timely_reports}}
GROUP BY ALL

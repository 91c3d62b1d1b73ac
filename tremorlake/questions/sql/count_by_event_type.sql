SELECT type, count(*) AS total_events
FROM {{cleaned_catalogue}}
GROUP BY ALL
ORDER BY total_events DESC, type

SELECT status, count(*) AS total_events
FROM {{cleaned_catalogue}}
GROUP BY ALL

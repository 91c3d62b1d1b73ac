SELECT net, count(*) AS total_reports
FROM {{cleaned_catalogue}}
GROUP BY ALL
ORDER BY total_reports DESC, net
LIMIT 1

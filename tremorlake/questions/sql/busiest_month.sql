SELECT month, count(*) AS earthquake_count
FROM {{cleaned_catalogue}}
GROUP BY ALL
ORDER BY earthquake_count DESC, month NULLS LAST
LIMIT 1

WITH catalogue AS (
    SELECT id, coalesce(max(updated), '-infinity') AS stored FROM raw_quakes GROUP BY id
)
SELECT
    received_at::DATE AS day,
    CASE
        WHEN NOT has_properties THEN 'unusable'
        WHEN status = 'deleted' THEN 'withdrawal'
        WHEN stored IS NULL THEN 'new'
        WHEN updated > stored THEN 'revision'
        ELSE 'stale'
    END AS kind,
    count(DISTINCT message_id) AS messages,
    count(DISTINCT id) AS events
FROM {{update_messages}}
LEFT JOIN catalogue USING (id)
GROUP BY ALL

WITH candidates AS (
    FROM {{raw_catalogue}}
    UNION ALL BY NAME
    SELECT * EXCLUDE (received_at, has_properties) FROM {{update_messages}} WHERE has_properties
),
winners AS (
    SELECT DISTINCT ON (id) *
    FROM candidates
    ORDER BY updated DESC NULLS LAST, message_id DESC NULLS LAST, COLUMNS(*) DESC NULLS LAST
)
FROM winners
WHERE status IS DISTINCT FROM 'deleted'

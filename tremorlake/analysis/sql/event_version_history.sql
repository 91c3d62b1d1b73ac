WITH versions AS (
    FROM {{update_messages}}
    WHERE updated IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, updated ORDER BY message_id DESC) = 1
)
SELECT
    id,
    (row_number() OVER history)::INTEGER AS version,
    message_id,
    updated AS valid_from,
    lead(updated) OVER history AS valid_to,
    mag,
    status,
    mag - lag(mag) OVER history AS mag_change,
    valid_to IS NULL AND status IS DISTINCT FROM 'deleted' AS is_current
FROM versions
WINDOW history AS (PARTITION BY id ORDER BY updated)

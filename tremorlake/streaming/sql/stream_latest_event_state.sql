WITH versions AS (
    SELECT DISTINCT ON (id) *
    FROM {{update_messages}}
    WHERE has_properties
    ORDER BY updated DESC NULLS LAST, message_id DESC
)
SELECT
    id,
    message_id,
    time,
    updated,
    latitude,
    longitude,
    depth_km,
    place,
    mag,
    status,
    coalesce({{country_of_place}}, 'Unknown') AS country,
    {{magnitude_category}} AS magnitude_category
FROM versions
WHERE status IS DISTINCT FROM 'deleted'

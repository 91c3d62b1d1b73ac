-- The update log, flattened.
WITH stored AS (
    SELECT * REPLACE (epoch_ms(time) AS time, epoch_ms(updated) AS updated)
    FROM (
        SELECT
            message_id,
            received_at,
            id,
            properties IS NOT NULL AS has_properties,
            geometry.coordinates[1] AS longitude,
            geometry.coordinates[2] AS latitude,
            geometry.coordinates[3] AS depth_km,
            unnest(properties)
        FROM quake_updates
    )
)
FROM {{gaps_to_null}}

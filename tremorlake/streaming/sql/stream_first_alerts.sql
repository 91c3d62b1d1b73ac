WITH messages AS (FROM {{update_messages}} WHERE status IS DISTINCT FROM 'deleted'),
calls AS (
    SELECT *, 'orange' AS alert FROM messages WHERE mag >= 5
    UNION ALL SELECT *, 'red' FROM messages WHERE mag >= 6
    UNION ALL SELECT *, 'tsunami' FROM messages WHERE tsunami = 1
)
SELECT DISTINCT ON (id, alert)
    id,
    alert,
    message_id,
    received_at AS alerted_at,
    mag,
    coalesce(place, 'Unknown') AS place,
    (epoch_us(received_at) - epoch_us(time)) / 1e6 AS delay_seconds
FROM calls
ORDER BY received_at, message_id

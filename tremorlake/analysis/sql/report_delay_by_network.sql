WITH first_messages AS (
    SELECT DISTINCT ON (id) id, net, time, received_at
    FROM {{update_messages}}
    WHERE time IS NOT NULL AND status IS DISTINCT FROM 'deleted'
    ORDER BY received_at, message_id
),
delays AS (
    SELECT
        net,
        CASE WHEN NOT EXISTS (
            FROM raw_quakes r WHERE r.id = m.id AND coalesce(r.updated, r.time) < m.received_at
        ) THEN (epoch_us(received_at) - epoch_us(time)) / 60e6 END AS minutes
    FROM first_messages m
)
SELECT
    coalesce(net, 'Unknown') AS net,
    count(minutes) AS events,
    count(*) - count(minutes) AS already_known,
    avg((minutes <= 10)::INTEGER) AS within_10_minutes,
    avg((minutes <= 60)::INTEGER) AS within_an_hour,
    avg((minutes <= 24 * 60)::INTEGER) AS within_a_day,
    median(minutes) AS median_delay_minutes
FROM delays
GROUP BY ALL

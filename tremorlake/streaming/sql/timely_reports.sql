-- The messages that live reports count, once each.
SELECT DISTINCT *, {{country_of_place}} AS country
FROM {{update_messages}}
WHERE status IS DISTINCT FROM 'deleted' AND received_at <= time + INTERVAL 24 HOURS

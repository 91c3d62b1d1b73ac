SELECT * EXCLUDE (start_date)
FROM {{feed_events}}

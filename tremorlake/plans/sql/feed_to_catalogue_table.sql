WITH raw AS (SELECT * EXCLUDE (response_id, start_date, feature_no) FROM {{feed_events}})
FROM {{cleaning_rules}}

WITH raw AS (SELECT * EXCLUDE (message_id) FROM {{upsert_catalogue_updates}})
FROM {{cleaning_rules}}

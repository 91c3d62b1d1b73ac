WITH raw AS (SELECT * REPLACE (nullif(id, '') AS id) FROM {{raw_catalogue}}),
counts AS (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM raw)
FROM counts UNPIVOT (missing FOR column_name IN (COLUMNS(*)))
WHERE missing > 0

WITH raw AS {{raw_catalogue}},
latest AS (
    SELECT DISTINCT ON (id) * FROM raw ORDER BY updated DESC NULLS LAST, COLUMNS(*) DESC NULLS LAST
),
counts AS (SELECT id, count(*) AS copies, count(DISTINCT updated) AS versions FROM raw GROUP BY id)
FROM latest
JOIN counts USING (id)

SELECT 'earthquake' AS table_name, count(*) AS row_count, 33 AS column_count
FROM raw_quakes

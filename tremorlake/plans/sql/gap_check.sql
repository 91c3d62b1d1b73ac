WITH counts AS (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM {{cleaned_catalogue}})
FROM counts UNPIVOT (missing FOR column_name IN (COLUMNS(*)))
WHERE column_name IN ('magerror', 'magtype', 'deptherror', 'rms', 'gap', 'nst', 'dmin', 'magnst')

WITH unfilled AS (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM {{raw_catalogue}}),
filled AS (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM {{cleaned_catalogue}}),
fills (column_name, fill_number, fill_text) AS (
    SELECT 'rms', median(rms), NULL FROM {{raw_catalogue}}
    UNION ALL
    SELECT unnest(['magerror', 'magnst', 'nst', 'dmin', 'gap', 'deptherror']), 0, NULL
    UNION ALL
    SELECT
        unnest(['place', 'locationsource', 'magtype', 'magsource', 'net', 'type']), NULL, 'Unknown'
)
SELECT column_name, missing_before, missing_after, fill_number, fill_text
FROM fills
JOIN (FROM unfilled UNPIVOT (missing_before FOR column_name IN (COLUMNS(*)))) USING (column_name)
JOIN (FROM filled UNPIVOT (missing_after FOR column_name IN (COLUMNS(*)))) USING (column_name)

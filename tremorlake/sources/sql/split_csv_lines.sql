-- Every CSV line with its fields and its kind.
-- Between quotes, every second piece is quoted text; only the commas of the others part fields.
WITH marked AS (
    SELECT
        file_id,
        line,
        array_to_string(
            list_transform(
                string_split(line, '"'),
                lambda piece, n: if(n % 2 = 1, replace(piece, ',', chr(31)), piece)
            ),
            '"'
        ) AS parted
    FROM raw_csv_lines
),
split AS (
    SELECT
        file_id,
        line,
        list_transform(
            string_split(parted, chr(31)),
            lambda field: nullif(
                CASE
                    WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"')
                    WHEN field LIKE '"%' THEN replace(field[2:], '""', '"')
                    ELSE field
                END,
                ''
            )
        ) AS fields
    FROM marked
)
SELECT
    file_id,
    fields,
    list_transform(fields, lambda field: nullif(try_cast(field AS DOUBLE), 'NaN')) AS numbers,
    list_transform(
        fields, lambda field: try_strptime(field, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])
    ) AS times,
    CASE
        WHEN line = '' THEN 'blank'
        WHEN len(fields) <> 26 THEN 'malformed'
        WHEN fields[1] = 'id' THEN 'header'
        WHEN fields[1] IS NULL THEN 'without_id'
        ELSE 'record'
    END AS kind
FROM split

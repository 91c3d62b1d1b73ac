WITH lines AS (
    SELECT
        file_id,
        kind,
        [4, 5] AS time_places,
        [6, 7, 8, 11, 13, 14, 16, 17, 18, 19, 20, 21, 26] AS number_places,
        list_count(list_select(fields, time_places || number_places)) AS given,
        list_count(list_select(times, time_places))
        + list_count(list_select(numbers, number_places)) AS parsed
    FROM {{split_csv_lines}}
)
SELECT
    file_id,
    count(*) AS lines,
    count(*) FILTER (kind = 'blank') AS blank_lines,
    count(*) FILTER (kind = 'malformed') AS malformed_lines,
    count(*) FILTER (kind = 'header') AS header_lines,
    count(*) FILTER (kind = 'without_id') AS lines_without_id,
    count(*) FILTER (kind = 'record') AS records,
    count(*) FILTER (kind = 'record' AND parsed < given) AS records_with_bad_values
FROM lines
GROUP BY file_id

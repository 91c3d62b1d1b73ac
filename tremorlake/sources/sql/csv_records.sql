-- The raw catalogue rows among the CSV lines.
SELECT
    fields[1] AS id,
    fields[2] AS ids,
    fields[3] AS sources,
    times[4] AS time,
    times[5] AS updated,
    numbers[6] AS latitude,
    numbers[7] AS longitude,
    numbers[8] AS depth_km,
    fields[9] AS place,
    fields[10] AS locationsource,
    numbers[11] AS mag,
    fields[12] AS magtype,
    numbers[13] AS magerror,
    numbers[14] AS magnst,
    fields[15] AS magsource,
    numbers[16] AS nst,
    numbers[17] AS dmin,
    numbers[18] AS rms,
    numbers[19] AS gap,
    numbers[20] AS deptherror,
    numbers[21]::BIGINT AS sig,
    fields[22] AS status,
    fields[23] AS net,
    fields[24] AS type,
    fields[25] AS types,
    numbers[26]::BIGINT AS tsunami
FROM {{split_csv_lines}}
WHERE kind = 'record'

-- Every feature with an id in a good response, as a raw catalogue row beside its origin.
WITH features AS (
    SELECT
        response_id,
        start_date,
        generate_subscripts(features, 1)::INTEGER AS feature_no,
        unnest(features) AS feature
    FROM {{opened_responses}}
),
parts AS (
    SELECT
        *,
        json_extract(feature, '$.properties') AS p,
        json_extract(feature, '$.geometry.coordinates') AS position
    FROM features
)
-- A JSON string keeps its quotes when cast to text, so only true numbers become doubles.
SELECT
    response_id,
    start_date,
    feature_no,
    feature ->> 'id' AS id,
    nullif(p ->> 'ids', '') AS ids,
    nullif(p ->> 'sources', '') AS sources,
    epoch_ms(try_cast((p -> 'time')::TEXT AS BIGINT)) AS time,
    epoch_ms(try_cast((p -> 'updated')::TEXT AS BIGINT)) AS updated,
    try_cast((position -> 1)::TEXT AS DOUBLE) AS latitude,
    try_cast((position -> 0)::TEXT AS DOUBLE) AS longitude,
    try_cast((position -> 2)::TEXT AS DOUBLE) AS depth_km,
    nullif(p ->> 'place', '') AS place,
    nullif(p ->> 'locationSource', '') AS locationsource,
    try_cast((p -> 'mag')::TEXT AS DOUBLE) AS mag,
    nullif(p ->> 'magType', '') AS magtype,
    try_cast((p -> 'magError')::TEXT AS DOUBLE) AS magerror,
    try_cast((p -> 'magNst')::TEXT AS DOUBLE) AS magnst,
    nullif(p ->> 'magSource', '') AS magsource,
    try_cast((p -> 'nst')::TEXT AS DOUBLE) AS nst,
    try_cast((p -> 'dmin')::TEXT AS DOUBLE) AS dmin,
    try_cast((p -> 'rms')::TEXT AS DOUBLE) AS rms,
    try_cast((p -> 'gap')::TEXT AS DOUBLE) AS gap,
    try_cast((p -> 'depthError')::TEXT AS DOUBLE) AS deptherror,
    try_cast((p -> 'sig')::TEXT AS BIGINT) AS sig,
    nullif(p ->> 'status', '') AS status,
    nullif(p ->> 'net', '') AS net,
    nullif(p ->> 'type', '') AS type,
    nullif(p ->> 'types', '') AS types,
    try_cast((p -> 'tsunami')::TEXT AS BIGINT) AS tsunami
FROM parts
WHERE (feature ->> 'id') <> ''

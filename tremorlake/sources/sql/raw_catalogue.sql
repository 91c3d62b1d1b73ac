-- The raw catalogue, with NaN and empty text as null.
WITH stored AS (FROM raw_quakes)
FROM {{gaps_to_null}}

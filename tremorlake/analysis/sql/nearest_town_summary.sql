WITH places AS (
    SELECT
        country,
        mag,
        unnest(regexp_extract(place, '^([0-9]{1,4}) km [NESW]{1,3} of ([^,]+),', ['km', 'town']))
    FROM {{cleaned_catalogue}}
)
SELECT
    country,
    town,
    count(*) AS quakes,
    min(km::INTEGER) AS nearest_km,
    avg(km::INTEGER) AS avg_km,
    max(mag) AS max_mag
FROM places
WHERE town <> ''
GROUP BY ALL

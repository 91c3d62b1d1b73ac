WITH spellings AS (
    SELECT
        country,
        count(*) AS quakes,
        lower(strip_accents(regexp_replace(country, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))) AS name
    FROM {{cleaned_catalogue}}
    GROUP BY country
)
SELECT
    country,
    quakes,
    first(country) OVER (PARTITION BY name ORDER BY quakes DESC, country) AS preferred,
    (sum(quakes) OVER (PARTITION BY name))::BIGINT AS total_quakes
FROM spellings
QUALIFY count(*) OVER (PARTITION BY name) > 1

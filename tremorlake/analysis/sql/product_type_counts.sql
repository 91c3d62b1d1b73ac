WITH products AS (
    SELECT mag, unnest(list_distinct(string_split(types, ','))) AS product FROM {{raw_catalogue}}
)
SELECT
    product,
    count(*) AS quakes,
    count(*) / (SELECT count(*) FROM raw_quakes) AS share,
    favg(mag) AS avg_mag
FROM products
WHERE product <> ''
GROUP BY product

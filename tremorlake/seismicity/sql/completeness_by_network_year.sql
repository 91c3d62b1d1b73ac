WITH rated AS (
    SELECT struct_pack(net, year) AS subject, mag FROM {{cleaned_catalogue}} WHERE year IS NOT NULL
)
SELECT subject.net, subject.year, * EXCLUDE (subject) FROM {{magnitude_fit}}

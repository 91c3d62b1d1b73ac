SELECT
    magtype,
    favg(mag) AS average_magnitude,
    round(average_magnitude + sign(average_magnitude) * 1e-9, 2) AS rounded_magnitude
FROM {{cleaned_catalogue}}
GROUP BY magtype
ORDER BY average_magnitude DESC NULLS LAST, magtype

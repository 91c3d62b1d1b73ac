SELECT
    favg(mag) FILTER (tsunami = 1) AS avg_mag_tsunami,
    favg(mag) FILTER (tsunami = 0) AS avg_mag_no_tsunami,
    avg_mag_tsunami - avg_mag_no_tsunami AS magnitude_difference
FROM {{raw_catalogue}}

WITH quakes AS {{cleaned_catalogue}}
SELECT country, year, month FROM quakes WHERE depth_km < 70
INTERSECT
SELECT country, year, month FROM quakes WHERE depth_km > 300

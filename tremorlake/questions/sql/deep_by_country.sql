SELECT country AS region, deep_quakes AS deep_focus_quakes
FROM {{shallow_deep_ratio}}
WHERE deep_quakes > 0
ORDER BY deep_quakes DESC, country

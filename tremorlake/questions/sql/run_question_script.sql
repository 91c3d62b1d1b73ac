WITH answers (question, result_rows) AS (
    SELECT 'top_10_strongest', count(*) FROM {{top_10_strongest}}
    UNION ALL SELECT 'top_10_deepest', count(*) FROM {{top_10_deepest}}
    UNION ALL SELECT 'shallow_strong', count(*) FROM {{shallow_strong}}
    UNION ALL SELECT 'avg_mag_by_type', count(*) FROM {{avg_mag_by_type}}
    UNION ALL SELECT 'busiest_year', count(*) FROM {{busiest_year}}
    UNION ALL SELECT 'busiest_month', count(*) FROM {{busiest_month}}
    UNION ALL SELECT 'busiest_weekday', count(*) FROM {{busiest_weekday}}
    UNION ALL SELECT 'quakes_per_hour', count(*) FROM {{quakes_per_hour}}
    UNION ALL SELECT 'busiest_network', count(*) FROM {{busiest_network}}
    UNION ALL SELECT 'top_5_impact', count(*) FROM {{top_5_impact}}
    UNION ALL SELECT 'impact_by_alert', count(*) FROM {{impact_by_alert}}
    UNION ALL SELECT 'count_by_status', count(*) FROM {{count_by_status}}
    UNION ALL SELECT 'count_by_event_type', count(*) FROM {{count_by_event_type}}
    UNION ALL SELECT 'count_by_types', count(*) FROM {{count_by_types}}
    UNION ALL SELECT 'high_station_coverage', count(*) FROM {{high_station_coverage}}
    UNION ALL SELECT 'tsunamis_per_year', count(*) FROM {{tsunamis_per_year}}
    UNION ALL SELECT 'count_by_alert', count(*) FROM {{count_by_alert}}
    UNION ALL SELECT 'top_5_countries_recent', count(*) FROM {{top_5_countries_recent}}
    UNION ALL SELECT 'shallow_and_deep_same_month', count(*) FROM {{shallow_and_deep_same_month}}
    UNION ALL SELECT 'yoy_growth', count(*) FROM {{yoy_growth}}
    UNION ALL SELECT 'top_3_active_regions', count(*) FROM {{top_3_active_regions}}
    UNION ALL SELECT 'equator_avg_depth', count(*) FROM {{equator_avg_depth}}
    UNION ALL SELECT 'shallow_deep_ratio', count(*) FROM {{shallow_deep_ratio}}
    UNION ALL SELECT 'tsunami_mag_difference', count(*) FROM {{tsunami_mag_difference}}
    UNION ALL SELECT 'least_reliable', count(*) FROM {{least_reliable}}
    UNION ALL SELECT 'deep_by_country', count(*) FROM {{deep_by_country}}
)
SELECT *, (SELECT count(*) FROM raw_quakes) AS table_rows
FROM answers

SELECT upper(alert_level[1]) || alert_level[2:] AS alert_level, total_earthquakes AS total_events
FROM {{count_by_alert}}
ORDER BY total_events DESC, alert_level

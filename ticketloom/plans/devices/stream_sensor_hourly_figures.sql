SELECT device_id, quantity, date_trunc('hour', event_time) AS hour_start, count(*) AS n_readings,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM clean_sensor_events
WHERE event_kind = 'reading'
GROUP BY ALL

WITH faults AS (
    SELECT device_id, event_time AS fault_time, count(*) AS n_errors
    FROM clean_sensor_events WHERE event_kind = 'log' AND log_level = 'ERROR' GROUP BY ALL
)
SELECT faults.device_id, fault_time, quantity, n_errors, count(value) AS n_readings,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       max(event_time) AS last_time, last(value ORDER BY event_time, value) AS last_value
FROM faults LEFT JOIN (FROM clean_sensor_events WHERE event_kind = 'reading') readings
  ON readings.device_id = faults.device_id AND event_time BETWEEN fault_time - INTERVAL 60 MINUTE AND fault_time
GROUP BY ALL

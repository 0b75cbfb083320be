SELECT trim(event_type, ' ') AS event_type, date_trunc('hour', make_timestamp(epoch_us(ts))) AS hour_start,
       count(*) AS n_readings, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM (SELECT DISTINCT * FROM events)
WHERE ts IS NOT NULL AND user_id IS NOT NULL AND trim(event_type, ' ') <> '' AND isfinite(value)
GROUP BY 1, 2

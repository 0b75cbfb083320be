-- The distinct clean readings and logs, readings with their value in the standard unit. Times are in UTC.
SELECT DISTINCT device_id, make_timestamp(epoch_us(event_time)) AS event_time, event_kind, quantity, unit, raw_value,
                log_level, log_text, raw_value * unit_factor + unit_shift AS value
FROM source_rows LEFT JOIN sensor_units USING (quantity, unit)
WHERE device_id IS NOT NULL AND event_time IS NOT NULL
  AND (event_kind = 'reading' AND raw_value BETWEEN lowest_raw AND highest_raw
       OR event_kind = 'log' AND log_level IN ('INFO', 'WARN', 'ERROR'))

WITH points AS (
    SELECT device_id, quantity, event_time, avg(value) AS value
    FROM clean_sensor_events WHERE event_kind = 'reading' GROUP BY ALL
), grid AS (
    SELECT DISTINCT device_id, quantity,
                    time_bucket(INTERVAL 10 MINUTE, event_time) + to_minutes(10 * step) AS grid_time
    FROM points, range(7) steps(step)
)
SELECT grid.device_id, grid.quantity, grid_time,
       a.value + (b.value - a.value) * (epoch_us(grid_time) - epoch_us(a.event_time))
                 / greatest(epoch_us(b.event_time) - epoch_us(a.event_time), 1) AS grid_value,
       a.event_time AS before_time, b.event_time AS after_time
FROM grid
ASOF JOIN points a ON a.device_id = grid.device_id AND a.quantity = grid.quantity AND a.event_time <= grid_time
ASOF JOIN points b ON b.device_id = grid.device_id AND b.quantity = grid.quantity AND b.event_time >= grid_time
WHERE epoch_us(b.event_time) - epoch_us(a.event_time) <= 3600000000

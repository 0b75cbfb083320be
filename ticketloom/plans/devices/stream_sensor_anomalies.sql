WITH readings AS (SELECT *, event_time::DATE AS day FROM clean_sensor_events WHERE event_kind = 'reading'),
baselines AS (
    SELECT device_id, quantity, day + 1 AS day, avg(value) AS baseline_mean, stddev_samp(value) AS baseline_sd
    FROM readings GROUP BY ALL HAVING count(*) >= 20 AND baseline_sd > 0.000001
), scored AS (
    SELECT *, abs(value - baseline_mean) / baseline_sd AS score
    FROM readings JOIN baselines USING (device_id, quantity, day)
)
SELECT device_id, quantity, date_trunc('hour', event_time) AS hour_start, count(*) AS n_readings,
       count(*) FILTER (score > 4) AS n_outliers, min(event_time) FILTER (score > 4) AS first_outlier,
       max(score) AS peak_score, baseline_mean, baseline_sd
FROM scored GROUP BY ALL HAVING n_outliers > 0

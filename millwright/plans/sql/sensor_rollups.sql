WITH windows AS (
    SELECT tag, value, unnest(['10min', '1h', '1d']) AS grain,
           unnest([time_bucket(INTERVAL 10 MINUTE, time), date_trunc('hour', time), time::DATE::TIMESTAMP])
               AS window_start
    FROM readings
    WHERE isfinite(value)
)
SELECT grain, tag, window_start, count(*) AS reading_count, avg(value) AS mean_value, min(value) AS min_value,
       max(value) AS max_value
FROM windows
GROUP BY ALL

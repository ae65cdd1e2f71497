-- Each tag's mean finite value per 10-minute window.
SELECT tag, time_bucket(INTERVAL 10 MINUTE, time) AS window_start, avg(value) AS value
FROM readings
WHERE isfinite(value)
GROUP BY ALL

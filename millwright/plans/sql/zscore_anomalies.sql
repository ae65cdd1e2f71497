WITH spread AS (SELECT tag, avg(value) AS mean, stddev(value) AS deviation FROM $series GROUP BY tag)
SELECT tag, window_start, value, (value - mean) / deviation AS zscore, (abs(zscore) > 3)::INT AS is_anomaly
FROM $series JOIN spread USING (tag)
WHERE deviation >= 1e-9

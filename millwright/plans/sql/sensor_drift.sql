WITH baselines AS (
    SELECT tag, avg(value) AS baseline
    FROM readings JOIN sensor_tags ON tag_name = tag
    WHERE isfinite(value) AND info = 'normal'
      AND label IN ('temperature', 'pressure', 'vacuum', 'flow', 'vibration', 'current', 'level')
    GROUP BY tag
    HAVING abs(baseline) >= 1e-9
)
SELECT tag, window_start, baseline,
       avg(value) OVER (PARTITION BY tag ORDER BY window_start ROWS 11 PRECEDING) AS recent_mean,
       (recent_mean - baseline) / abs(baseline) AS drift,
       CASE WHEN abs(drift) >= 0.10 THEN 'failure' WHEN abs(drift) >= 0.05 THEN 'pre_failure'
            WHEN abs(drift) >= 0.02 THEN 'degrading' ELSE 'normal' END AS severity
FROM $series JOIN baselines USING (tag)

WITH candidates AS (
    SELECT row_number() OVER (ORDER BY time DESC, tag, info, finite DESC NULLS LAST) AS place,
           time, location_id, location_name, tag, info, finite AS value, unit
    FROM $located
    WHERE time >= (SELECT now - INTERVAL 7 DAY FROM $newest) AND info IN ('critical_failure', 'anomaly_detected')
)
SELECT *,
       (SELECT count(*) FROM candidates WHERE info = 'critical_failure' AND place <= 30) AS shown_critical,
       (SELECT count(*) FROM candidates WHERE info = 'critical_failure') AS total_critical
FROM candidates
WHERE place <= 30

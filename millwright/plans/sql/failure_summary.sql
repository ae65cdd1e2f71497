SELECT location_id, location_name,
       count(*) FILTER (info = 'critical_failure') AS critical_failures,
       count(*) FILTER (info = 'anomaly_detected') AS anomalies,
       count(*) FILTER (info = 'warning_detected') AS warnings,
       row_number() OVER (ORDER BY critical_failures DESC, location_id) AS place
FROM $located
WHERE time >= (SELECT now - INTERVAL 30 DAY FROM $newest)
GROUP BY location_id, location_name

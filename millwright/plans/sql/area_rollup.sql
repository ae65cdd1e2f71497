SELECT CASE grouping(area.location_id, r.location_id) WHEN 0 THEN 'machine' WHEN 1 THEN 'area' ELSE 'total' END AS level,
       area.location_id AS area_id, r.location_id, count(DISTINCT r.location_id) AS machines,
       count(*) FILTER (info = 'critical_failure') AS critical_failures,
       count(*) FILTER (info = 'anomaly_detected') AS anomalies,
       count(*) FILTER (info = 'warning_detected') AS warnings,
       avg(finite) FILTER (label = 'temperature') AS mean_temperature,
       max(finite) FILTER (label = 'temperature') AS max_temperature,
       max(finite) FILTER (label = 'vibration') AS max_vibration
FROM $located r
JOIN locations machine ON machine.location_id = r.location_id
LEFT JOIN locations area ON area.location_id = machine.parent_id
WHERE r.is_machine AND time >= (SELECT now - INTERVAL 30 DAY FROM $newest)
GROUP BY ROLLUP (area.location_id, r.location_id)
HAVING count(*) > 0

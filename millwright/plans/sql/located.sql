-- Readings with their sensor and location, their state, their finite value and their 10-minute window.
SELECT r.*, t.label, t.unit, t.is_critical, l.location_id, l.location_name, l.equipment_code, l.is_machine,
       CASE r.info WHEN 'normal' THEN 'normal' WHEN 'warning_detected' THEN 'degrading'
                   WHEN 'anomaly_detected' THEN 'pre_failure' WHEN 'critical_failure' THEN 'failure'
                   WHEN 'scheduled_maintenance' THEN 'maintenance' ELSE 'unknown' END AS machine_state,
       (machine_state = 'failure')::INT AS is_failure,
       (machine_state IN ('degrading', 'pre_failure'))::INT AS is_pre_failure,
       CASE WHEN isfinite(r.value) THEN r.value END AS finite,
       time_bucket(INTERVAL 10 MINUTE, r.time) AS window_start
FROM readings r
JOIN sensor_tags t ON t.tag_name = r.tag
JOIN locations l ON l.location_id = t.location_id

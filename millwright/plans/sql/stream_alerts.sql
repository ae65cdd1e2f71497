WITH raised AS (
    SELECT *, if(finite > 250, 'temperature_critical', 'temperature_attention') AS alert
    FROM $located
    WHERE label = 'temperature' AND finite > 230
    UNION ALL
    SELECT *, if(info = 'critical_failure', 'failure', 'anomaly')
    FROM $located
    WHERE info IN ('critical_failure', 'anomaly_detected')
)
SELECT time, tag, alert, finite AS value, location_id, location_name, is_critical, loaded_at FROM raised

WITH polls AS (
    SELECT location_id, time, list(info) AS infos,
           max(finite) FILTER (label = 'status') AS status, max(finite) FILTER (label = 'vibration') AS vibration,
           max(finite) FILTER (label = 'maintenance') AS maintenance, max(finite) FILTER (label = 'alarm') AS alarm
    FROM $located
    WHERE finite IS NOT NULL AND label IN ('status', 'vibration', 'maintenance', 'alarm')
    GROUP BY location_id, time
)
SELECT location_id, time,
       CASE WHEN last_value(status IGNORE NULLS) OVER w = 0 THEN 'critical_failure'
            WHEN last_value(vibration IGNORE NULLS) OVER w >= 4.1 THEN 'anomaly_detected'
            WHEN last_value(maintenance IGNORE NULLS) OVER w <> 0 THEN 'scheduled_maintenance'
            WHEN last_value(alarm IGNORE NULLS) OVER w <> 0 THEN 'warning_detected'
            ELSE 'normal' END AS derived_info,
       coalesce(list_contains(infos, derived_info), false) AS is_confirmed
FROM polls
WINDOW w AS (PARTITION BY location_id ORDER BY time)

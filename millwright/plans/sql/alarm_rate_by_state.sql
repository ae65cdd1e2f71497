SELECT location_id, machine_state, count(*) AS reading_count, count(*) FILTER (finite <> 0) AS alarms,
       alarms / reading_count AS alarm_rate,
       CASE machine_state WHEN 'normal' THEN 0.01 WHEN 'degrading' THEN 0.08 WHEN 'pre_failure' THEN 0.30
                          WHEN 'failure' THEN 0.90 END::DOUBLE AS expected_rate,
       alarm_rate - expected_rate AS excess
FROM $located
WHERE finite IS NOT NULL AND contains(lower(label), 'alarm')
GROUP BY location_id, machine_state

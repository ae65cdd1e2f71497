WITH phased AS (
    SELECT *, (date_diff('microsecond', TIMESTAMP '2026-01-01', time) // 3600000000 % 240 + 240) % 240 AS hours,
           CASE WHEN hours <= 167 THEN 'normal' WHEN hours <= 203 THEN 'degrading'
                WHEN hours <= 220 THEN 'pre_failure' WHEN hours <= 227 THEN 'failure'
                WHEN hours <= 235 THEN 'maintenance' ELSE 'recovery' END AS phase
    FROM $located
)
SELECT location_id, phase, count(*) AS reading_count,
       count(*) FILTER (machine_state = replace(phase, 'recovery', 'normal')) AS matching,
       matching / reading_count AS match_rate, phase NOT IN ('failure', 'maintenance') AS planned_available,
       count(*) FILTER (machine_state IN ('failure', 'maintenance')) AS down_readings
FROM phased
GROUP BY location_id, phase

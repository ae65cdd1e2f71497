-- The dataset rows of `period`, a set of readings that the including statement defines.
WITH voted AS (
    SELECT tag, value, location_id, location_name, time_bucket(INTERVAL 10 MINUTE, time) AS window_start,
           CASE info WHEN 'normal' THEN 'normal' WHEN 'warning_detected' THEN 'degrading'
                     WHEN 'anomaly_detected' THEN 'pre_failure' WHEN 'critical_failure' THEN 'failure'
                     WHEN 'scheduled_maintenance' THEN 'maintenance' ELSE 'unknown' END AS state,
           count(*) OVER (PARTITION BY location_id, window_start, state) AS votes
    FROM period JOIN sensor_tags ON tag_name = tag JOIN locations USING (location_id)
),
examples AS (
    SELECT window_start, location_id, location_name, bool_or(state = 'failure')::INT AS is_failure,
           bool_or(state IN ('degrading', 'pre_failure'))::INT AS is_pre_failure,
           first(state ORDER BY votes DESC, state) AS machine_state
    FROM voted
    GROUP BY window_start, location_id, location_name
    HAVING bool_or(isfinite(value))
),
means AS (SELECT window_start, tag AS tag_name, avg(value) AS mean FROM voted WHERE isfinite(value) GROUP BY ALL)
SELECT window_start, location_id, location_name, tag_name AS tag, coalesce(mean, 0) AS value, is_failure,
       is_pre_failure, machine_state
FROM examples JOIN sensor_tags USING (location_id) LEFT JOIN means USING (window_start, tag_name)

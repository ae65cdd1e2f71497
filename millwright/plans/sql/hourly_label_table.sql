WITH hours AS (
    SELECT *, date_trunc('hour', time) AS hour_start,
           count(*) OVER (PARTITION BY location_id, hour_start, machine_state) AS votes
    FROM $located
)
SELECT hour_start AS window_start, location_id,
       coalesce(avg(finite) FILTER (label = 'temperature'), 0) AS temperature_mean,
       coalesce(avg(finite) FILTER (label = 'pressure'), 0) AS pressure_mean,
       coalesce(avg(finite) FILTER (label = 'vacuum'), 0) AS vacuum_mean,
       coalesce(avg(finite) FILTER (label = 'flow'), 0) AS flow_mean,
       coalesce(avg(finite) FILTER (label = 'vibration'), 0) AS vibration_mean,
       coalesce(avg(finite) FILTER (label = 'current'), 0) AS current_mean,
       coalesce(avg(finite) FILTER (label = 'level'), 0) AS level_mean,
       max(is_failure) AS is_failure, max(is_pre_failure) AS is_pre_failure,
       first(machine_state ORDER BY votes DESC, machine_state) AS machine_state
FROM hours
GROUP BY hour_start, location_id
HAVING count(finite) > 0

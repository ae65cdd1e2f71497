WITH serviced AS (
    SELECT *, max(end_time) FILTER (machine_state = 'maintenance') OVER machine AS last_maintenance_end,
           max(start_time) FILTER (machine_state = 'maintenance') OVER machine AS last_maintenance_start
    FROM $machine_episodes
    WINDOW machine AS (PARTITION BY location_id)
)
SELECT location_id, location_name, machine_state, start_time AS state_since, end_time AS last_seen,
       date_diff('microsecond', start_time, (SELECT now FROM $newest)) / 3.6e9 AS hours_in_state, last_maintenance_end,
       count(*) FILTER (machine_state = 'failure' AND coalesce(start_time > last_maintenance_start, true))
           OVER (PARTITION BY location_id) AS failures_since
FROM serviced
QUALIFY is_open AND machine_state IN ('failure', 'pre_failure')

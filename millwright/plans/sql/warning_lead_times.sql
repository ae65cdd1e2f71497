WITH numbered AS (
    -- Counted from the end, a run of warnings shares its number with the episode that breaks it.
    SELECT *, machine_state IN ('degrading', 'pre_failure') AS is_warning,
           count(*) FILTER (NOT is_warning) OVER (PARTITION BY location_id ORDER BY start_time DESC) AS run
    FROM $machine_episodes
)
SELECT location_id, max(start_time) AS failure_start, min(start_time) FILTER (is_warning) AS warning_start,
       min(start_time) FILTER (machine_state = 'pre_failure') AS first_anomaly,
       date_diff('microsecond', warning_start, failure_start) / 6e7 AS lead_minutes, bool_or(is_warning) AS was_warned
FROM numbered
GROUP BY location_id, run
HAVING bool_or(machine_state = 'failure')

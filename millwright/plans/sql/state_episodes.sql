WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY time)
              - row_number() OVER (PARTITION BY location_id, machine_state ORDER BY time) AS island
    FROM $moments
),
spans AS (
    SELECT location_id, machine_state, min(time) AS start_time, max(time) AS last_time, count(*) AS moments,
           lead(min(time)) OVER (PARTITION BY location_id ORDER BY min(time)) AS next_start
    FROM islands
    GROUP BY location_id, machine_state, island
)
SELECT location_id, start_time, coalesce(next_start, last_time) AS end_time, machine_state,
       date_diff('microsecond', start_time, end_time) / 1e6 AS duration_seconds, moments,
       next_start IS NULL AS is_open, machine_state NOT IN ('failure', 'maintenance') AS is_available
FROM spans

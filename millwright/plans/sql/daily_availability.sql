WITH days AS (
    SELECT *, unnest(generate_series(start_time::DATE::TIMESTAMP, end_time, INTERVAL 1 DAY)) AS midnight
    FROM $machine_episodes
),
pieces AS (
    SELECT *, date_diff('microsecond', greatest(start_time, midnight), least(end_time, midnight + INTERVAL 1 DAY))
              / 3.6e9 AS hours
    FROM days
)
SELECT location_id, midnight::DATE AS day, sum(hours) AS observed_hours,
       coalesce(sum(hours) FILTER (machine_state = 'failure'), 0) AS failure_hours,
       coalesce(sum(hours) FILTER (machine_state = 'maintenance'), 0) AS maintenance_hours,
       1 - (failure_hours + maintenance_hours) / observed_hours AS availability
FROM pieces
WHERE hours > 0
GROUP BY location_id, midnight

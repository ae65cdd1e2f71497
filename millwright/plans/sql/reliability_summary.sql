WITH numbered AS (
    SELECT *, count(*) FILTER (is_available) OVER (PARTITION BY location_id ORDER BY start_time) AS stop
    FROM $machine_episodes
),
spans AS (
    SELECT location_id, sum(duration_seconds) / 3600 AS hours,
           CASE WHEN is_available THEN 'up' WHEN bool_or(machine_state = 'failure') THEN 'breakdown'
                ELSE 'planned' END AS kind
    FROM numbered
    GROUP BY location_id, stop, is_available
)
SELECT location_id, count(*) FILTER (kind = 'breakdown') AS breakdowns,
       count(*) FILTER (kind = 'planned') AS planned_stops,
       coalesce(sum(hours) FILTER (kind = 'up'), 0) AS uptime_hours,
       coalesce(sum(hours) FILTER (kind = 'breakdown'), 0) AS breakdown_hours,
       coalesce(sum(hours) FILTER (kind = 'planned'), 0) AS planned_hours,
       uptime_hours / nullif(breakdowns, 0) AS mtbf_hours, breakdown_hours / nullif(breakdowns, 0) AS mttr_hours,
       uptime_hours / nullif(sum(hours), 0) AS availability
FROM spans
GROUP BY location_id

WITH numbered AS (
    SELECT *, count(*) FILTER (is_available) OVER (PARTITION BY location_id ORDER BY start_time) AS stop
    FROM $state_episodes
),
stops AS (
    SELECT location_id, min(start_time) AS start_time, CASE WHEN NOT bool_or(is_open) THEN max(end_time) END AS end_time,
           bool_or(machine_state = 'failure') AS is_breakdown
    FROM numbered
    WHERE NOT is_available
    GROUP BY location_id, stop
)
SELECT location_id, start_time, end_time, date_diff('microsecond', start_time, end_time) / 6e7 AS minutes, is_breakdown
FROM stops

WITH timed AS (
    SELECT *, date_diff('microsecond', start_time, period_end) AS planned,
           (SELECT sum(date_diff('microsecond', greatest(e.start_time, c.start_time), least(e.end_time, c.period_end)))
            FROM $state_episodes e
            WHERE e.location_id = c.location_id AND NOT is_available
              AND e.start_time < c.period_end AND e.end_time > c.start_time) AS down
    FROM $campaign_totals c
    WHERE period_end > start_time
)
SELECT location_id, start_time, sku_code, planned / 6e7 AS planned_minutes,
       (planned - coalesce(down, 0)) / 6e7 AS up_minutes, up_minutes / planned_minutes AS availability,
       CASE WHEN up_minutes * ideal_speed > 0 THEN produced / (up_minutes * ideal_speed) END AS performance,
       CASE WHEN produced > 0 THEN (produced - rejected) / produced END AS quality,
       availability * performance * quality AS oee
FROM timed

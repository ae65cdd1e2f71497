WITH samples AS (
    SELECT tag, time, max(value) AS value, lag(max(value)) OVER (PARTITION BY tag ORDER BY time) AS earlier
    FROM readings JOIN sensor_tags ON tag_name = tag
    WHERE isfinite(value) AND label IN ('production', 'rejects', 'runtime', 'failure_counter', 'trip_counter')
    GROUP BY tag, time
)
SELECT tag, time, value, if(value < earlier, value, value - earlier) AS increase,
       coalesce(value < earlier, false) AS is_reset
FROM samples

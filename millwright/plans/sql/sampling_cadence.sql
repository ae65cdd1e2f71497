WITH samples AS (
    SELECT DISTINCT tag, time,
           CASE WHEN label IN ('temperature', 'pressure', 'flow', 'vibration', 'current', 'vacuum') THEN 1
                WHEN label = 'level' THEN 2
                WHEN label IN ('production', 'runtime') THEN 5
                WHEN label IN ('failure_counter', 'trip_counter') THEN 10 END AS expected_minutes
    FROM readings JOIN sensor_tags ON tag_name = tag
),
spaces AS (
    SELECT *, lag(time) OVER (PARTITION BY tag ORDER BY time) AS earlier,
           date_diff('minute', date_trunc('minute', earlier), date_trunc('minute', time)) AS step,
           date_diff('microsecond', earlier, time) / 1e6 AS gap_seconds
    FROM samples
    WHERE expected_minutes IS NOT NULL
)
SELECT tag, expected_minutes, count(*) AS gaps, count(*) FILTER (step < expected_minutes) AS too_fast,
       count(*) FILTER (step = expected_minutes) AS on_time, count(*) FILTER (step > expected_minutes) AS too_slow,
       median(gap_seconds) AS median_gap_seconds, max(gap_seconds) AS max_gap_seconds
FROM spaces
WHERE earlier IS NOT NULL
GROUP BY tag, expected_minutes

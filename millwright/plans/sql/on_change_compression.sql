WITH samples AS (
    SELECT tag, time, max(value) AS value
    FROM readings JOIN sensor_tags ON tag_name = tag
    WHERE isfinite(value) AND label IN ('alarm', 'maintenance', 'status', 'current_sku', 'setup_change')
    GROUP BY ALL
),
numbered AS (
    SELECT *, lag(value) OVER w AS previous_value, row_number() OVER w AS n, count(*) OVER (PARTITION BY tag) AS total
    FROM samples
    WINDOW w AS (PARTITION BY tag ORDER BY time)
)
SELECT tag, time, value, previous_value,
       coalesce(lead(n) OVER (PARTITION BY tag ORDER BY time), total + 1) - n AS samples
FROM numbered
WHERE previous_value IS DISTINCT FROM value

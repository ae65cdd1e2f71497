WITH grid AS (
    SELECT location_id, tag_name AS tag, window_start
    FROM (SELECT DISTINCT location_id, window_start FROM $located) JOIN sensor_tags USING (location_id)
),
neighbours AS (
    SELECT *, last_value(value IGNORE NULLS) OVER (PARTITION BY tag ORDER BY window_start) AS earlier,
           last_value(value IGNORE NULLS) OVER (PARTITION BY tag ORDER BY window_start DESC) AS later
    FROM grid LEFT JOIN $series USING (tag, window_start)
)
SELECT location_id, tag, window_start, coalesce(earlier, later, 0) AS value,
       CASE WHEN neighbours.value IS NOT NULL THEN 'observed' WHEN earlier IS NOT NULL THEN 'forward'
            WHEN later IS NOT NULL THEN 'backward' ELSE 'zero' END AS filled_by
FROM neighbours

WITH codes AS (
    SELECT location_id, time, max(finite)::INT AS sku_code
    FROM $located
    WHERE label IN ('current_sku', 'running_sku') AND finite BETWEEN 0 AND 2147483647 AND finite = floor(finite)
    GROUP BY location_id, time
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY time)
              - row_number() OVER (PARTITION BY location_id, sku_code ORDER BY time) AS island
    FROM codes
)
SELECT location_id, min(time) AS start_time, max(time) AS end_time,
       lead(min(time)) OVER (PARTITION BY location_id ORDER BY min(time)) AS next_start, sku_code,
       count(*) AS samples, date_diff('microsecond', start_time, end_time) / 3.6e9 AS hours,
       CASE WHEN hours < 8 THEN 'short' WHEN hours > 72 THEN 'long' ELSE 'normal' END AS length_class
FROM islands
GROUP BY location_id, sku_code, island

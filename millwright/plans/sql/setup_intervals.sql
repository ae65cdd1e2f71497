WITH flags AS (
    SELECT location_id, time, bool_or(finite <> 0) AS is_on
    FROM $located
    WHERE label = 'setup_change' AND finite IS NOT NULL
    GROUP BY location_id, time
),
switches AS (
    SELECT * FROM flags QUALIFY is_on IS DISTINCT FROM lag(is_on) OVER (PARTITION BY location_id ORDER BY time)
),
setups AS (
    SELECT location_id, time AS start_time, lead(time) OVER (PARTITION BY location_id ORDER BY time) AS end_time
    FROM switches
    QUALIFY is_on
)
SELECT *, date_diff('microsecond', start_time, end_time) / 6e7 AS minutes,
       CASE WHEN end_time IS NULL THEN 'open' WHEN minutes < 30 THEN 'short' WHEN minutes > 180 THEN 'long'
            ELSE 'normal' END AS length_class,
       (SELECT arg_max(sku_code, c.start_time) FROM $sku_campaigns c
        WHERE c.location_id = s.location_id AND c.start_time <= s.start_time) AS from_sku,
       (SELECT arg_max(sku_code, c.start_time) FROM $sku_campaigns c
        WHERE c.location_id = s.location_id AND c.start_time <= s.end_time) AS to_sku
FROM setups s

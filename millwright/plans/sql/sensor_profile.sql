SELECT tag, count(*) AS reading_count, count(finite) AS finite_count, min(time) AS first_time, max(time) AS last_time,
       ((SELECT epoch_us(now) FROM $newest) - epoch_us(max(time))) // 60000000 AS silent_minutes,
       min(finite) AS min_value, max(finite) AS max_value, avg(finite) AS mean_value, stddev_samp(finite) AS std_value,
       count(DISTINCT finite) < 2 AS is_constant
FROM (SELECT *, CASE WHEN isfinite(value) THEN value END AS finite FROM readings)
GROUP BY tag

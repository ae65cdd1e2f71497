-- The exact numbers that approx_daily_coverage estimates.
WITH days AS (
    SELECT time::DATE AS day, count(*) AS reading_count, count(DISTINCT tag) AS tag_count,
           count(DISTINCT location_id) AS location_count,
           count(DISTINCT (tag, date_trunc('minute', time))) AS tag_minutes
    FROM $located
    GROUP BY ALL
),
tag_days AS (SELECT DISTINCT tag, time::DATE AS seen FROM $located)
SELECT *, (SELECT count(DISTINCT tag) FROM tag_days WHERE seen BETWEEN day - 6 AND day) AS week_tag_count FROM days

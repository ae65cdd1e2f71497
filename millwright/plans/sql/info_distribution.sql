SELECT info, count(*) AS reading_count, count(DISTINCT tag) AS tag_count,
       100 * count(*) / (SELECT count(*) FROM readings) AS percent, min(time) AS first_time, max(time) AS last_time
FROM readings
WHERE info IS NOT NULL
GROUP BY info

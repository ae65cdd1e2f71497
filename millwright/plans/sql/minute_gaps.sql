WITH covered AS (
    SELECT location_id, date_trunc('minute', time) AS covered_minute FROM $located
    UNION
    SELECT location_id, (SELECT date_trunc('minute', now) + INTERVAL 1 MINUTE FROM $newest) FROM $located
)
SELECT location_id,
       lag(covered_minute) OVER (PARTITION BY location_id ORDER BY covered_minute) + INTERVAL 1 MINUTE AS gap_start,
       covered_minute - INTERVAL 1 MINUTE AS gap_end,
       date_diff('minute', gap_start, covered_minute) AS missing_minutes,
       covered_minute > (SELECT now FROM $newest) AS is_ongoing
FROM covered
QUALIFY missing_minutes > 0

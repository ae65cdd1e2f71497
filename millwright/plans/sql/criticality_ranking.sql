WITH trouble AS (
    SELECT location_id, location_name, count(DISTINCT window_start) FILTER (is_failure = 1) AS failure_windows,
           count(DISTINCT window_start) FILTER (is_pre_failure = 1) AS pre_failure_windows
    FROM $located
    WHERE is_machine AND time::DATE = (SELECT now::DATE FROM $newest)
    GROUP BY location_id, location_name
),
health AS (
    SELECT location_id, min(h.health_score) AS min_health
    FROM $health_score h
    WHERE window_start::DATE = (SELECT now::DATE FROM $newest)
    GROUP BY location_id
)
SELECT *, row_number() OVER (
              ORDER BY failure_windows DESC, pre_failure_windows DESC, round(min_health, 6) NULLS LAST, location_id
          ) AS place
FROM trouble LEFT JOIN health USING (location_id)

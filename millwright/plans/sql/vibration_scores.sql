-- Each window with a vibration reading: its peak as the score, and whether it is a positive.
SELECT location_id, max(finite) FILTER (label = 'vibration') AS score, max(is_pre_failure) = 1 AS is_positive
FROM $located
GROUP BY location_id, window_start
HAVING score IS NOT NULL

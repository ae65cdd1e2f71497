SELECT *, lag(value, 1) OVER w AS lag_1, lag(value, 3) OVER w AS lag_3, lag(value, 6) OVER w AS lag_6
FROM $series
WHERE regexp_matches(lower(tag), 'temp|pressure|vibration|current')
WINDOW w AS (PARTITION BY tag ORDER BY window_start)

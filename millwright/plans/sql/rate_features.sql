WITH steps AS (
    SELECT *, lag(value) OVER (PARTITION BY tag ORDER BY window_start) AS earlier, coalesce(value - earlier, 0) AS diff
    FROM $series
    WHERE regexp_matches(lower(tag), 'temp|pressure|vibration')
)
SELECT tag, window_start, value, if(abs(earlier) >= 1e-9, 100 * diff / abs(earlier), 0) AS pct_change, diff,
       coalesce(diff - lag(diff) OVER (PARTITION BY tag ORDER BY window_start), 0) AS acceleration
FROM steps

WITH marked AS (SELECT *, window_start < (SELECT now - INTERVAL 7 DAY FROM $newest) AS is_fitted FROM $series),
scales AS (SELECT tag, avg(value) AS mean, stddev_pop(value) AS deviation FROM marked WHERE is_fitted GROUP BY tag)
SELECT tag, window_start, value, (value - mean) / deviation AS scaled, is_fitted
FROM marked JOIN scales USING (tag)
WHERE deviation >= 1e-9

SELECT *,
       avg(value) OVER (w ROWS 2 PRECEDING) AS rolling_mean_3, stddev(value) OVER (w ROWS 2 PRECEDING) AS rolling_std_3,
       avg(value) OVER (w ROWS 5 PRECEDING) AS rolling_mean_6, stddev(value) OVER (w ROWS 5 PRECEDING) AS rolling_std_6,
       avg(value) OVER (w ROWS 11 PRECEDING) AS rolling_mean_12,
       stddev(value) OVER (w ROWS 11 PRECEDING) AS rolling_std_12
FROM $series
WINDOW w AS (PARTITION BY tag ORDER BY window_start)

WITH days AS (
    SELECT location_id, time::DATE AS day, coalesce(sum(increase), 0) AS units, count(*) FILTER (is_reset) AS resets
    FROM $located_increases
    WHERE label = 'production'
    GROUP BY ALL
)
SELECT location_id, day, round(units, 2) AS produced, resets,
       round(sum(units) OVER (PARTITION BY location_id ORDER BY day), 2) AS running_total
FROM days

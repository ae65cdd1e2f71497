-- The health scores of `cells`, a series with locations that the including statement defines.
WITH ranged AS (
    SELECT *, min(value) OVER (PARTITION BY tag) AS low, max(value) OVER (PARTITION BY tag) AS high,
           count(DISTINCT tag) OVER (PARTITION BY location_id) AS sensors,
           if(high - low < 1e-9, 0, (value - low) / (high - low + 1e-10) * 100 / sensors) AS penalty
    FROM cells
    WHERE regexp_matches(lower(tag), 'temp|pressure|vibration|current')
)
SELECT location_id, window_start, sensors, least(greatest(100 - sum(penalty), 0), 100) AS health_score
FROM ranged
GROUP BY location_id, window_start, sensors

WITH levels AS (
    SELECT location_id, window_start, label, avg(finite) AS mean, max(finite) AS peak
    FROM $located
    WHERE finite IS NOT NULL
    GROUP BY ALL
),
signals AS (
    SELECT location_id, window_start, label, peak - lag(peak) OVER w AS rise,
           CASE WHEN label <> 'production' THEN mean
                WHEN rise >= 0 THEN rise / date_diff('minute', lag(window_start) OVER w, window_start) END AS signal
    FROM levels
    WINDOW w AS (PARTITION BY location_id, label ORDER BY window_start)
),
regimes AS (
    SELECT location_id, window_start, if(max(is_failure + is_pre_failure) > 0, 'degraded', 'healthy') AS regime
    FROM $located
    GROUP BY ALL
)
SELECT location_id, regime, x.label || '_' || y.label AS pair, count(*) AS windows,
       CASE WHEN max(x.signal) - min(x.signal) >= 1e-9 AND max(y.signal) - min(y.signal) >= 1e-9
            THEN corr(x.signal, y.signal) END AS correlation
FROM signals x
JOIN signals y USING (location_id, window_start)
JOIN regimes USING (location_id, window_start)
WHERE pair IN ('pressure_temperature', 'vacuum_temperature', 'vibration_current', 'flow_production')
  AND x.signal IS NOT NULL AND y.signal IS NOT NULL
GROUP BY location_id, regime, pair

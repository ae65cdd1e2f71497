WITH bands (label, limits) AS (
    VALUES ('temperature', [55, 65, 66, 75, 76, 88, 90, 110]::DOUBLE[]),
           ('pressure', [3.5, 5, 5.1, 6.2, 6.3, 7.5, 7.6, 10]),
           ('vacuum', [55, 70, 71, 85, 86, 100, 101, 120]),
           ('flow', [80, 120, 70, 79, 55, 69, 0, 54]),
           ('vibration', [1, 2.5, 2.6, 4, 4.1, 6, 6.1, 10]),
           ('current', [18, 28, 29, 35, 36, 42, 43, 55]),
           ('level', [45, 85, 35, 44, 20, 34, 0, 19])
)
SELECT location_id, label,
       CASE WHEN finite BETWEEN limits[1] AND limits[2] THEN 'normal'
            WHEN finite BETWEEN limits[3] AND limits[4] THEN 'degrading'
            WHEN finite BETWEEN limits[5] AND limits[6] THEN 'pre_failure'
            WHEN finite BETWEEN limits[7] AND limits[8] THEN 'failure' ELSE 'none' END AS band,
       machine_state, count(*) AS reading_count
FROM $located JOIN bands USING (label)
WHERE finite IS NOT NULL
GROUP BY ALL

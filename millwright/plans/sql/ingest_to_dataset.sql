WITH extended AS (SELECT time, tag, value, info FROM readings UNION ALL SELECT * FROM $readings_append),
mark AS (SELECT max(window_start) AS high_water FROM $dataset_full_build),
period AS (
    SELECT * FROM extended
    WHERE time >= coalesce((SELECT high_water FROM mark), (SELECT max(time) - INTERVAL 90 DAY FROM extended))
)
SELECT * FROM $dataset_rows

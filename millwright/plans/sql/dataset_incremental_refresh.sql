WITH clock AS (SELECT now, now - INTERVAL 7 DAY AS cut FROM $newest),
first_run AS (
    WITH period AS (
        SELECT * FROM readings
        WHERE greatest(loaded_at, time) <= (SELECT cut FROM clock) AND time >= (SELECT cut - INTERVAL 90 DAY FROM clock)
    )
    SELECT * FROM $dataset_rows
),
second_run AS (
    WITH period AS (
        SELECT * FROM readings
        WHERE time >= coalesce((SELECT max(window_start) FROM first_run), (SELECT now - INTERVAL 90 DAY FROM clock))
    )
    SELECT * FROM $dataset_rows
)
SELECT * FROM first_run ANTI JOIN second_run USING (window_start, location_id)
UNION ALL
SELECT * FROM second_run

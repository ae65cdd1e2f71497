WITH clock AS (SELECT now - INTERVAL 7 DAY AS cut FROM $newest),
stored AS (WITH period AS (SELECT * FROM readings WHERE loaded_at <= (SELECT cut FROM clock)) FROM $dataset_rows),
rebuilt AS (WITH period AS (SELECT * FROM readings) FROM $dataset_rows),
touched AS (SELECT window_start, location_id FROM $located WHERE loaded_at > (SELECT cut FROM clock))
SELECT window_start, location_id, tag, if(s.value IS NULL, 'inserted', 'updated') AS action, s.value AS old_value,
       r.value, r.is_failure, r.is_pre_failure, s.machine_state AS old_state, r.machine_state
FROM rebuilt r
SEMI JOIN touched USING (window_start, location_id)
LEFT JOIN stored s USING (window_start, location_id, tag)

SELECT batch_id, outcome, count(*) AS row_count, min(time) FILTER (outcome = 'valid') AS first_time,
       max(time) FILTER (outcome = 'valid') AS last_time, max(value) FILTER (outcome = 'valid') AS max_value
FROM $checked_uploads
GROUP BY batch_id, outcome

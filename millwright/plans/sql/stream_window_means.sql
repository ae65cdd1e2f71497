SELECT tag, window_start, location_id, count(*) AS reading_count, avg(finite) AS mean_value,
       max(is_failure) AS is_failure, max(is_pre_failure) AS is_pre_failure
FROM $located
GROUP BY tag, window_start, location_id

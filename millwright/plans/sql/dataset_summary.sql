SELECT count(DISTINCT example) AS examples, count(DISTINCT location_id) AS location_count,
       count(DISTINCT window_start) AS window_count, count(DISTINCT tag) AS tag_count,
       min(window_start) AS first_window, max(window_start) AS last_window,
       count(DISTINCT example) FILTER (is_failure = 1) AS failures,
       count(DISTINCT example) FILTER (is_pre_failure = 1) AS pre_failures,
       100 * failures / nullif(examples, 0) AS failure_percent,
       100 * pre_failures / nullif(examples, 0) AS pre_failure_percent
FROM (SELECT *, (window_start, location_id) AS example FROM $dataset_full_build)

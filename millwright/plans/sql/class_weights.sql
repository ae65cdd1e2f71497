SELECT location_id, is_pre_failure, count(DISTINCT window_start) AS examples,
       examples / sum(examples) OVER w AS share, sum(examples) OVER w / (count(*) OVER w * examples) AS weight
FROM $dataset_full_build
GROUP BY location_id, is_pre_failure
WINDOW w AS (PARTITION BY location_id)

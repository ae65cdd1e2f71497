SELECT location_id, tag, (3 + row_number() OVER (PARTITION BY location_id ORDER BY tag))::INT AS column_number,
       count(*) AS row_count, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM $dataset_full_build
GROUP BY location_id, tag

WITH keys AS (
    SELECT file_id, file_name, len(records) AS size,
           CASE file_name WHEN 'location.json' THEN 'location_id' WHEN 'sku.json' THEN 'id' ELSE 'tag_name' END AS name,
           [json_extract(r, name)::VARCHAR FOR r IN records IF json_type(r, name) <> 'NULL'] AS present
    FROM $master_files
    WHERE records IS NOT NULL
)
SELECT file_id, file_name, size AS records, size - len(present) AS null_keys,
       coalesce(len([n FOR n IN map_values(list_histogram(present)) IF n > 1]), 0) AS repeated_keys,
       len(present) - len(list_distinct(present)) AS surplus_records,
       null_keys = 0 AND surplus_records = 0 AS is_clean
FROM keys

-- Every uploaded row with its outcome, and the parsed time and value that count if it is valid.
SELECT batch_id, tag, info, try_cast(time_text AS TIMESTAMP) AS time,
       try_cast(replace(value_text, 'SKU_', '') AS DOUBLE) AS value,
       CASE WHEN time IS NULL OR time_text LIKE '0000%' OR NOT regexp_full_match(
                    time_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?') THEN 'bad_time'
            WHEN coalesce(tag, '') = '' THEN 'no_tag'
            WHEN tag_name IS NULL THEN 'unknown_tag'
            WHEN coalesce(label, '') = '' THEN 'no_label'
            WHEN coalesce(value_text, '') = '' THEN 'no_value'
            WHEN NOT regexp_full_match(value_text, '-?\d+(\.\d+)?|SKU_\d+') THEN 'bad_value'
            ELSE 'valid' END AS outcome
FROM inbound_readings
LEFT JOIN sensor_tags ON tag_name = tag

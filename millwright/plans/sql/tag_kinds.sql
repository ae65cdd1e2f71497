SELECT tag_name, label,
       CASE WHEN tag_name = '' OR coalesce(label, '') = '' THEN 'skipped'
            WHEN regexp_matches(lower(label),
                'temp|pressure|vacuum|flow|vibration|current|level|wear|health|lubrication') THEN 'analog'
            WHEN regexp_matches(lower(label),
                'production|runtime|hourmeter|hours|maintenance|(failure|trip|start)_counter') THEN 'counter'
            WHEN contains(lower(label), 'alarm') THEN 'alarm'
            WHEN contains(lower(label), 'sku') THEN 'sku'
            WHEN contains(lower(label), 'status') THEN 'status'
            ELSE 'other' END AS kind,
       count(tag) AS reading_count
FROM sensor_tags LEFT JOIN readings ON tag = tag_name
GROUP BY tag_name, label

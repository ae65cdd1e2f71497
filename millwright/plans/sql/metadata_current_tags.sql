WITH in_force AS (
    SELECT site, delivered_at, file_name, unnest(records) AS r, generate_subscripts(records, 1)::INT AS record_number
    FROM $master_files
    JOIN (SELECT site, max(delivered_at) AS delivered_at FROM $metadata_load WHERE status = 'loaded' GROUP BY site)
        USING (site, delivered_at)
),
typed AS (
    SELECT site, delivered_at, file_name, record_number,
           CASE WHEN json_type(r, 'location_id') LIKE '%BIGINT' THEN try_cast(r ->> 'location_id' AS BIGINT) END
               AS location_id,
           CASE WHEN json_type(r, 'tag_name') = 'VARCHAR' THEN r ->> 'tag_name' END AS tag_name,
           CASE WHEN json_type(r, 'label') = 'VARCHAR' THEN r ->> 'label' END AS label,
           CASE WHEN json_type(r, 'unit') = 'VARCHAR' THEN r ->> 'unit' END AS unit,
           CASE WHEN json_type(r, 'location_name') = 'VARCHAR' THEN r ->> 'location_name' END AS location_name,
           json_extract(r, if(file_name = 'tag.json', 'is_critical', 'is_machine')) AS raw_flag,
           CASE WHEN json_type(raw_flag) = 'BOOLEAN' THEN raw_flag::BOOLEAN
                WHEN json_type(raw_flag) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN raw_flag::DOUBLE <> 0 END AS flag
    FROM in_force
),
places AS (
    SELECT * FROM typed WHERE file_name = 'location.json'
    QUALIFY row_number() OVER (PARTITION BY site, location_id ORDER BY record_number) = 1
)
SELECT t.site, t.delivered_at, t.record_number, t.tag_name, t.location_id, t.label, t.unit, t.flag AS is_critical,
       p.location_name, p.flag AS is_machine
FROM typed t
LEFT JOIN places p ON p.site = t.site AND p.location_id = t.location_id
WHERE t.file_name = 'tag.json'

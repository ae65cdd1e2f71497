WITH expected AS (
    SELECT site, delivered_at, unnest([1, 2, 3]) AS turn,
           unnest(['location.json', 'sku.json', 'tag.json']) AS file_name,
           unnest([['equipment_code', 'is_machine', 'location_id'], ['id', 'is_active', 'sku_code'],
                   ['is_critical', 'location_id', 'tag_name']]) AS required
    FROM (SELECT DISTINCT site, delivered_at FROM metadata_files)
),
delivered AS (
    SELECT *, flatten([json_keys(r) FOR r IN records]) AS present
    FROM expected LEFT JOIN $master_files USING (site, delivered_at, file_name)
),
checked AS (
    SELECT site, delivered_at, turn, file_name, len(records) AS size,
           array_to_string([c FOR c IN required IF NOT list_contains(present, c)], ',') AS missing,
           CASE WHEN file_id IS NULL THEN 1 WHEN records IS NULL THEN 2 WHEN missing <> '' THEN 3 ELSE 4 END AS fault
    FROM delivered
)
SELECT site, delivered_at, ['missing_file', 'bad_json', 'missing_columns', 'loaded'][min(fault)] AS status,
       CASE WHEN status <> 'loaded' THEN first(file_name ORDER BY fault, turn) END AS bad_file,
       CASE WHEN status = 'missing_columns' THEN first(missing ORDER BY fault, turn) END AS missing_columns,
       CASE WHEN status = 'loaded' THEN max(size) FILTER (turn = 1) END AS location_rows,
       CASE WHEN status = 'loaded' THEN max(size) FILTER (turn = 2) END AS sku_rows,
       CASE WHEN status = 'loaded' THEN max(size) FILTER (turn = 3) END AS tag_rows
FROM checked
GROUP BY site, delivered_at

SELECT l.location_id, location_name, equipment_code, count(tag_name) AS tag_count,
       count(*) FILTER (is_critical) AS critical_tags,
       row_number() OVER (ORDER BY location_name NULLS LAST, l.location_id) AS place
FROM locations l
LEFT JOIN sensor_tags t ON t.location_id = l.location_id
WHERE is_machine
GROUP BY l.location_id, location_name, equipment_code

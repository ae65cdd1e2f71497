SELECT 'unknown_tag' AS problem, tag AS subject, count(*) AS reading_count
FROM readings ANTI JOIN sensor_tags ON tag_name = tag
GROUP BY tag
UNION ALL
SELECT 'tag_without_location', tag_name, count(tag)
FROM sensor_tags ANTI JOIN locations USING (location_id) LEFT JOIN readings ON tag_name = tag
GROUP BY tag_name
UNION ALL
SELECT 'silent_tag', tag_name, 0 FROM sensor_tags ANTI JOIN readings ON tag_name = tag
UNION ALL
SELECT 'unknown_parent', location_id::VARCHAR, 0
FROM locations
WHERE parent_id NOT IN (SELECT location_id FROM locations)

SELECT tag_name, t.location_id, location_name, t.description, label, unit, is_critical,
       row_number() OVER (ORDER BY t.location_id NULLS LAST, tag_name) AS place
FROM sensor_tags t
LEFT JOIN locations l ON l.location_id = t.location_id

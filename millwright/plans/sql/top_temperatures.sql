SELECT location_id, location_name, avg(finite) AS mean_value, max(finite) AS max_value, min(finite) AS min_value,
       CASE WHEN max_value > 250 THEN 'critical' WHEN max_value > 230 THEN 'attention' ELSE 'normal' END AS alert,
       row_number() OVER (ORDER BY max_value DESC, location_id) AS place
FROM $located
WHERE time >= (SELECT now - INTERVAL 7 DAY FROM $newest) AND label = 'temperature' AND finite IS NOT NULL
GROUP BY location_id, location_name

SELECT location_id, location_name, avg(finite) AS mean_value, max(finite) AS max_value,
       row_number() OVER (ORDER BY max_value DESC, location_id) AS place
FROM $located
WHERE time >= (SELECT now - INTERVAL 7 DAY FROM $newest) AND label = 'vibration' AND finite IS NOT NULL
GROUP BY location_id, location_name

SELECT question_id, location_id, location_name, last_update, count(*) AS sensors
FROM $question_machine_status
JOIN $machine_status USING (location_id)
WHERE in_newest_30
GROUP BY ALL

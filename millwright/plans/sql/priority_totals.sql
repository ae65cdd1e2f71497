-- The rows of assistant_priority_answers without their wording.
WITH lists AS (
    SELECT 'criticality' AS topic, place, location_id, location_name, failure_windows > 0 AS has_failed
    FROM $criticality_ranking
    UNION ALL
    SELECT 'maintenance', row_number() OVER (ORDER BY machine_state <> 'failure', state_since, location_id),
           location_id, location_name, machine_state = 'failure'
    FROM $maintenance_worklist
),
totals AS (SELECT topic, count(*) AS machines, count(*) FILTER (has_failed) AS failed_machines FROM lists GROUP BY topic),
topics(topic, keywords) AS (VALUES ('criticality', 'crític|critic|urgente'), ('maintenance', 'manuten|vistoria'))
SELECT question_id, topic, coalesce(machines, 0) AS machines, coalesce(failed_machines, 0) AS failed_machines,
       location_id, location_name
FROM operator_questions
JOIN topics ON regexp_matches(lower(question), keywords)
LEFT JOIN totals USING (topic)
LEFT JOIN (FROM lists WHERE place = 1) USING (topic)

WITH mentions AS (
    SELECT question_id, asked_at, location_id
    FROM operator_questions
    JOIN locations ON is_machine AND location_name <> '' AND contains(lower(question), lower(location_name))
    WHERE CASE WHEN contains(lower(question), lower(location_name))
               THEN regexp_matches(lower(question), regexp_escape(lower(location_name)) || '([^0-9]|\z)') END
)
SELECT question_id, q.location_id, m.time AS state_time, m.machine_state
FROM mentions q
ASOF LEFT JOIN $moments m ON m.location_id = q.location_id AND q.asked_at >= m.time

-- The rows of assistant_prompt_build without their headings.
WITH sizes AS (SELECT intent, count(*) AS facts FROM $intent_facts GROUP BY intent),
pictures AS (SELECT location_id, count(*) AS facts FROM $machine_status WHERE in_newest_30 GROUP BY location_id),
mentions AS (
    SELECT question_id, lower(location_name) AS name, coalesce(facts, 0) AS facts
    FROM $question_machine_status JOIN locations USING (location_id) LEFT JOIN pictures USING (location_id)
),
week AS (SELECT coalesce(max(shown_critical), 0) AS shown, coalesce(max(total_critical), 0) AS total FROM $week_failures),
sections AS (
    SELECT question_id, intent AS section, coalesce(facts, 0) AS facts
    FROM $question_intents AS asked LEFT JOIN sizes USING (intent)
    WHERE intent <> 'command' AND NOT (
        intent IN ('desodorizador', 'caldeira', 'branqueamento', 'compressor')
        AND EXISTS (FROM mentions WHERE mentions.question_id = asked.question_id AND contains(name, asked.intent)))
    UNION ALL
    SELECT question_id, 'named_machines', sum(facts)::BIGINT FROM mentions GROUP BY question_id
)
SELECT question_id, section,
       row_number() OVER (PARTITION BY question_id ORDER BY list_position(
           ['temperature', 'week_failures', 'machine_list', 'failure_summary', 'desodorizador', 'caldeira',
            'branqueamento', 'compressor', 'named_machines', 'general'], section))::INT AS place,
       facts,
       CASE WHEN facts > 0 THEN 'found' WHEN section = 'week_failures' THEN 'no_failures' ELSE 'no_data' END AS finding,
       CASE WHEN section = 'week_failures' THEN shown END::BIGINT AS shown_critical,
       CASE WHEN section = 'week_failures' THEN total END::BIGINT AS total_critical
FROM sections, week

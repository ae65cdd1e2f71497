-- The rows of assistant_fallback_answers without their wording.
WITH sizes AS (SELECT intent, count(*) AS size FROM $intent_facts GROUP BY intent),
hottest AS (SELECT location_id, max_value, alert FROM $top_temperatures WHERE place = 1),
asked AS (
    SELECT question_id, list(intent) AS intents, coalesce(sum(size), 0)::BIGINT AS fact_count
    FROM $question_intents LEFT JOIN sizes USING (intent)
    WHERE intent <> 'command'
    GROUP BY question_id
),
kinds AS (
    SELECT question_id, fact_count,
           CASE WHEN contains(lower(question), 'temperatura')
                THEN if(EXISTS (FROM hottest), 'hottest_machine', 'no_temperature_data')
                WHEN contains(lower(question), 'semana') AND list_contains(intents, 'week_failures')
                     AND NOT EXISTS (FROM $week_failures) THEN 'no_failures'
                ELSE 'facts' END AS answer_kind
    FROM asked JOIN operator_questions USING (question_id)
)
SELECT question_id, answer_kind, location_id, max_value, alert, fact_count
FROM kinds LEFT JOIN hottest ON answer_kind = 'hottest_machine'

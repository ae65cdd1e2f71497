-- The rows of assistant_fact_context without their wording.
WITH words AS (SELECT unnest(['desodorizador', 'caldeira', 'branqueamento', 'compressor']) AS word),
chosen AS (
    SELECT word, arg_min(location_id, place) AS location_id
    FROM $machine_directory JOIN words ON contains(lower(location_name), word)
    GROUP BY word
),
facts (intent, place, location_id, detail, value) AS (
    SELECT 'temperature', place, location_id, alert, max_value FROM $top_temperatures
    UNION ALL
    SELECT 'week_failures', place, location_id, info, value FROM $week_failures WHERE place <= 10
    UNION ALL
    SELECT 'machine_list', place, location_id, location_name, NULL FROM $machine_directory
    UNION ALL
    SELECT 'failure_summary', place, location_id, location_name, critical_failures FROM $failure_summary
    WHERE place <= 5
    UNION ALL
    SELECT word, row_number() OVER (PARTITION BY word ORDER BY label), location_id, label, value
    FROM $machine_status JOIN chosen USING (location_id)
    WHERE in_newest_30
    UNION ALL
    SELECT 'general', 1, NULL, NULL, NULL
)
SELECT intent, place, questions, location_id, detail, value
FROM facts JOIN (SELECT intent, count(*) AS questions FROM $question_intents GROUP BY intent) USING (intent)

WITH entries AS (
    SELECT location_id, time, date_trunc('minute', time) AS clock_minute, is_failure, is_pre_failure, label, finite
    FROM $located
    UNION ALL BY NAME
    SELECT location_id, time, increase FROM $located_increases WHERE label = 'production'
)
SELECT location_id, time::DATE AS day,
       CASE WHEN hour(time) <= 5 THEN 'madrugada' WHEN hour(time) <= 13 THEN 'manha'
            WHEN hour(time) <= 21 THEN 'tarde' ELSE 'noite' END AS shift,
       count(DISTINCT clock_minute) AS reported_minutes,
       count(DISTINCT clock_minute) FILTER (is_failure = 1) AS failure_minutes,
       count(DISTINCT clock_minute) FILTER (is_pre_failure = 1) AS warning_minutes,
       coalesce(sum(increase), 0) AS produced,
       max(finite) FILTER (label = 'temperature') AS max_temperature,
       max(finite) FILTER (label = 'vibration') AS max_vibration
FROM entries JOIN locations USING (location_id)
WHERE is_machine
GROUP BY location_id, day, shift

WITH offers AS (
    SELECT tag, date_trunc('minute', time) AS minute_start, time, value, info,
           count(*) OVER (PARTITION BY tag, minute_start) AS offered
    FROM $checked_uploads
    WHERE outcome = 'valid'
    QUALIFY row_number() OVER (PARTITION BY tag, minute_start ORDER BY batch_id, time, value, info NULLS LAST) = 1
)
SELECT *, coalesce(time < (SELECT max(r.time) FROM readings r WHERE r.tag = offers.tag), false) AS is_late
FROM offers
WHERE NOT EXISTS (SELECT 1 FROM readings r WHERE r.tag = offers.tag AND date_trunc('minute', r.time) = minute_start)

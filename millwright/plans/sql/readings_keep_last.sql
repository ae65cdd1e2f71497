WITH cleaned AS (SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value) FROM readings)
SELECT tag, time, value, info, loaded_at, count(*) OVER same AS copies,
       count(DISTINCT (value, info)) OVER same > 1 AS has_conflict
FROM cleaned
WINDOW same AS (PARTITION BY tag, time)
QUALIFY row_number() OVER (PARTITION BY tag, time ORDER BY loaded_at DESC, value DESC NULLS LAST, info NULLS LAST) = 1

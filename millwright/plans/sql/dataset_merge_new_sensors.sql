WITH means AS (
    SELECT window_start, location_id, date_diff('day', window_start::DATE, (SELECT now::DATE FROM $newest)) AS age,
           avg(finite) FILTER (label = 'temperature') AS t, avg(finite) FILTER (label = 'pressure') AS p,
           avg(finite) FILTER (label = 'flow') AS f, avg(finite) FILTER (label = 'vibration') AS v
    FROM $located
    GROUP BY window_start, location_id
),
winners AS (
    SELECT *, CASE WHEN age <= 14 AND coalesce(t, p, v) IS NOT NULL THEN 'new'
                   WHEN age > 7 AND coalesce(t, p, f) IS NOT NULL THEN 'stored' END AS origin
    FROM means
)
SELECT window_start, location_id, coalesce(t, 0) AS temperature, coalesce(p, 0) AS pressure,
       CASE origin WHEN 'stored' THEN coalesce(f, 0) END AS flow,
       CASE origin WHEN 'new' THEN coalesce(v, 0) END AS vibration, origin
FROM winners
WHERE origin IS NOT NULL

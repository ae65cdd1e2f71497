WITH ordered AS (
    SELECT *, max(time) OVER (PARTITION BY location_id) AS last_update,
           row_number() OVER (
               PARTITION BY location_id ORDER BY time DESC, tag, finite DESC NULLS LAST, info NULLS LAST
           ) AS recency
    FROM $located
    WHERE label <> ''
)
SELECT location_id, location_name, label, time, tag, finite AS value, unit, info, recency <= 30 AS in_newest_30,
       last_update
FROM ordered
QUALIFY recency = min(recency) OVER (PARTITION BY location_id, label)

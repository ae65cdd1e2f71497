WITH RECURSIVE chain AS (
    SELECT location_id AS below, location_id AS above FROM locations
    UNION
    SELECT below, parent.location_id
    FROM chain
    JOIN locations child ON child.location_id = above
    JOIN locations parent ON parent.location_id = child.parent_id
),
roots AS (
    SELECT below AS location_id,
           max(above) FILTER (parent_id IS NULL OR parent_id NOT IN (SELECT location_id FROM locations)) AS root_id,
           CASE WHEN root_id IS NOT NULL THEN count(*) - 1 END::INT AS depth
    FROM chain
    JOIN locations ON locations.location_id = above
    GROUP BY below
),
totals AS (
    SELECT above AS location_id, count(DISTINCT below) FILTER (l.is_machine) AS machines,
           count(r.tag) AS reading_count, count(*) FILTER (info = 'critical_failure') AS critical_failures
    FROM chain
    JOIN locations l ON l.location_id = below
    LEFT JOIN $located r ON r.location_id = below
    GROUP BY above
)
SELECT * FROM roots JOIN totals USING (location_id)

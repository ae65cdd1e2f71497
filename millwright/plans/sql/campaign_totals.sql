-- Each campaign with the end of its period, its product, and what was measured in the period.
WITH periods AS (SELECT *, coalesce(next_start, end_time) AS period_end FROM $sku_campaigns),
products AS (SELECT * FROM skus QUALIFY id = max(id) OVER (PARTITION BY sku_code)),
measures AS (
    SELECT location_id AS measured_at, time, label, increase AS amount FROM $located_increases
    UNION ALL
    SELECT location_id, time, label, finite FROM $located WHERE label = 'temperature'
),
totals AS (
    SELECT location_id, start_time, period_end, sku_code,
           coalesce(sum(amount) FILTER (label = 'production'), 0) AS produced,
           coalesce(sum(amount) FILTER (label = 'rejects'), 0) AS rejected,
           avg(amount) FILTER (label = 'temperature') AS mean_temperature
    FROM periods
    LEFT JOIN measures ON measured_at = location_id AND time > start_time AND time <= period_end
    GROUP BY location_id, start_time, period_end, sku_code
)
SELECT * FROM totals LEFT JOIN products USING (sku_code)

SELECT DISTINCT window_start, location_id, hour(window_start)::INT AS hour,
       (isodow(window_start) - 1)::INT AS day_of_week, day(window_start)::INT AS day_of_month,
       month(window_start)::INT AS month, (day_of_week >= 5)::INT AS is_weekend,
       (hour >= 22 OR hour <= 5)::INT AS is_night,
       CASE WHEN hour <= 5 THEN 'madrugada' WHEN hour <= 13 THEN 'manha' WHEN hour <= 21 THEN 'tarde'
            ELSE 'noite' END AS shift,
       list_position(['madrugada', 'manha', 'noite', 'tarde'], shift) - 1 AS shift_encoded
FROM $located
WHERE finite IS NOT NULL

WITH points AS (
    SELECT DISTINCT location_id, score AS threshold,
           count(*) FILTER (is_positive) OVER falling AS tp, count(*) FILTER (NOT is_positive) OVER falling AS fp,
           count(*) FILTER (is_positive) OVER whole - tp AS fn, count(*) FILTER (NOT is_positive) OVER whole - fp AS tn
    FROM $vibration_scores
    WINDOW whole AS (PARTITION BY location_id), falling AS (PARTITION BY location_id ORDER BY score DESC)
)
SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy, tp / (tp + fp) AS "precision",
       if(tp = 0, 0, tp / (tp + fn)) AS recall, 2 * tp / (2 * tp + fp + fn) AS f1,
       CASE WHEN recall >= 0.8 THEN 'high' WHEN recall >= 0.6 THEN 'medium' ELSE 'low' END AS recall_grade,
       CASE WHEN "precision" >= 0.7 THEN 'high' WHEN "precision" >= 0.4 THEN 'medium' ELSE 'low' END AS precision_grade
FROM points
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY f1 DESC, threshold) = 1

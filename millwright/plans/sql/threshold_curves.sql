SELECT DISTINCT score AS threshold,
       count(*) FILTER (is_positive) OVER falling AS tp, count(*) FILTER (NOT is_positive) OVER falling AS fp,
       count(*) FILTER (is_positive) OVER () - tp AS fn, count(*) FILTER (NOT is_positive) OVER () - fp AS tn,
       tp / (tp + fp) AS precision, if(tp = 0, 0, tp / (tp + fn)) AS recall,
       if(fp = 0, 0, fp / (fp + tn)) AS false_positive_rate, 2 * tp / (2 * tp + fp + fn) AS f1
FROM $vibration_scores
WINDOW falling AS (ORDER BY score DESC)

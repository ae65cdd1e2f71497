-- By the rank-sum formula, with tied scores sharing their mean rank.
WITH ranked AS (
    SELECT *, (rank() OVER own + count(*) OVER own) / 2 AS own_rank,
           (rank() OVER fleet + count(*) OVER fleet) / 2 AS fleet_rank
    FROM $vibration_scores
    WINDOW own AS (PARTITION BY location_id ORDER BY score), fleet AS (ORDER BY score)
),
pooled AS (
    SELECT count(*) FILTER (is_positive) AS p, count(*) - p AS n,
           (sum(fleet_rank) FILTER (is_positive) - p * (p + 1) / 2) / nullif(p * n, 0) AS area
    FROM ranked
)
SELECT location_id, count(*) FILTER (is_positive) AS positives, count(*) - positives AS negatives,
       (sum(own_rank) FILTER (is_positive) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc,
       (SELECT area FROM pooled) AS fleet_auc
FROM ranked
GROUP BY location_id

WITH period AS (SELECT * FROM readings WHERE time >= (SELECT now - INTERVAL 90 DAY FROM $newest))
SELECT * FROM $dataset_rows

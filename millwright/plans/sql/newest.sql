-- The present: the time of the newest reading.
SELECT max(time) AS now FROM readings

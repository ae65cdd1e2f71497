SELECT time, tag, value, info
FROM $checked_uploads
WHERE outcome = 'valid' AND date_trunc('minute', time) NOT IN (SELECT date_trunc('minute', time) FROM readings)

SELECT tag_name, location_id,
       [k FOR k IN ['production', 'counter', 'runtime', 'downtime', 'rejects', 'efficiency', 'maintenance_flag',
                    'batch_time', 'setup_change', 'days_since_last_maintenance']
          IF contains(lower(tag_name), k)][1] AS keyword,
       keyword IS NOT NULL AS is_removed,
       regexp_matches(lower(tag_name), 'temp|pressure|vibration|current') AS gets_lags,
       regexp_matches(lower(tag_name), 'temp|pressure|vibration') AS gets_rates
FROM sensor_tags

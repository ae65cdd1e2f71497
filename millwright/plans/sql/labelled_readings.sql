SELECT time, tag, value, info, label, location_id, unit, is_critical, location_name, equipment_code,
       machine_state, is_failure, is_pre_failure
FROM $located

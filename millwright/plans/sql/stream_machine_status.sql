SELECT location_id, label, time, tag, value, unit, info FROM $machine_status

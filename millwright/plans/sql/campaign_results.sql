SELECT location_id, start_time, sku_code, sku_name, produced, rejected,
       (produced - rejected) * selling_price - produced * raw_material_cost AS margin,
       mean_temperature, mean_temperature - target_temperature AS temperature_offset
FROM $campaign_totals

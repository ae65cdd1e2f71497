SELECT id, sku_code, margin_estimate, selling_price - raw_material_cost AS computed_margin,
       margin_estimate - computed_margin AS difference,
       CASE WHEN difference IS NULL THEN 'incomplete' WHEN difference = 0 THEN 'ok' ELSE 'mismatch' END AS verdict,
       sku_code IS NOT NULL AND id = max(id) OVER (PARTITION BY sku_code) AS is_current
FROM skus

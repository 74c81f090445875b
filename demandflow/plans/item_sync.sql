-- The serving item table after a sync: old rows plus item rows with new codes.
SELECT sku, description, case_weight, brand, segment FROM sku_serving
UNION ALL
SELECT sku, description, case_weight, brand, segment FROM (SELECT * FROM item_master m
WHERE NOT EXISTS (SELECT 1 FROM sku_serving s WHERE s.sku IS NOT DISTINCT FROM m.sku))

-- Item master rows whose code the serving table lacks.
SELECT * FROM item_master m
WHERE NOT EXISTS (SELECT 1 FROM sku_serving s WHERE s.sku IS NOT DISTINCT FROM m.sku)

-- Catalog rows whose item code the serving item table lacks.
SELECT * FROM item_catalog c
WHERE NOT EXISTS (SELECT 1 FROM sku_serving s WHERE s.sku IS NOT DISTINCT FROM c.item)

-- Serving item rows whose code is no longer in the master.
SELECT * FROM sku_serving s WHERE NOT EXISTS (SELECT 1 FROM item_master m WHERE m.sku IS NOT DISTINCT FROM s.sku)

-- Every export row with the reason the demand joins would drop it (or null).
SELECT f.*, CASE WHEN f.sku IS NULL THEN 'null_sku'
            WHEN NOT EXISTS (SELECT 1 FROM item_master m WHERE m.sku = f.sku) THEN 'unknown_sku'
            WHEN f.start_ts IS NULL THEN 'null_start' END AS reason
FROM fcst_export f

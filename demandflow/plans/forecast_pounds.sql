-- Export forecast rows joined to their item rows, with cases converted to pounds.
SELECT f.sku, f.start_ts, f.qty, i.case_weight, CAST(f.qty * i.case_weight AS DECIMAL(31,8)) AS lbs
FROM fcst_export f JOIN item_master i ON f.sku = i.sku

-- Pounds per SKU for March 2016, both boundary instants included, described items only.
SELECT f.sku, CAST(SUM(f.qty * i.case_weight) AS DECIMAL(38,8)) AS lbs
FROM fcst_export f JOIN item_master i ON f.sku = i.sku AND i.description IS NOT NULL AND i.description <> ''
WHERE f.start_ts BETWEEN TIMESTAMP '2016-03-01 00:00:00' AND TIMESTAMP '2016-04-01 00:00:00'
GROUP BY f.sku

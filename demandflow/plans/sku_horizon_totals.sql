-- Rows, cases and pounds per SKU over the horizon, each row once.
SELECT f.sku, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(SUM(f.qty) AS DECIMAL(28,4)) AS cases,
       CAST(SUM(f.qty * i.case_weight) AS DECIMAL(38,8)) AS lbs
FROM fcst_export f JOIN item_master i ON f.sku = i.sku
WHERE f.start_ts BETWEEN TIMESTAMP '2016-01-01 00:00:00' AND TIMESTAMP '2018-01-01 00:00:00'
GROUP BY f.sku

-- Company-wide cases and pounds per calendar month, with the SKUs forecast.
SELECT CAST(year(f.start_ts) AS INTEGER) AS cal_year, CAST(month(f.start_ts) AS INTEGER) AS cal_month,
       CAST(SUM(f.qty) AS DECIMAL(28,4)) AS cases, CAST(SUM(f.qty * i.case_weight) AS DECIMAL(38,8)) AS lbs,
       CAST(COUNT(DISTINCT f.sku) AS BIGINT) AS skus
FROM fcst_import f JOIN item_master i ON f.sku = i.sku
GROUP BY year(f.start_ts), month(f.start_ts)

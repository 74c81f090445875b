-- The serving forecast table after a refresh: the rollup numbered by SKU, year and month.
WITH r AS (
SELECT f.sku, CAST(month(f.start_ts) AS INTEGER) AS cal_month, CAST(year(f.start_ts) AS INTEGER) AS cal_year,
       CAST(SUM(f.qty) AS DECIMAL(28,4)) AS cases, CAST(SUM(f.qty * i.case_weight) AS DECIMAL(38,8)) AS lbs
FROM fcst_import f JOIN item_master i ON f.sku = i.sku
GROUP BY f.sku, month(f.start_ts), year(f.start_ts)
)
SELECT CAST(row_number() OVER (ORDER BY sku, cal_year NULLS LAST, cal_month NULLS LAST) AS BIGINT) AS rn,
       sku, cal_month, cal_year, cases, lbs
FROM r

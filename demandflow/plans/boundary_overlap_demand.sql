-- Pounds dated exactly on a month boundary b1..b24, per SKU and boundary.
WITH bounds AS (
  SELECT n, TIMESTAMP '2016-01-01 00:00:00' + INTERVAL (n - 1) MONTH AS lo, TIMESTAMP '2016-01-01 00:00:00' + INTERVAL (n) MONTH AS hi FROM range(1, 25) t(n)
)
SELECT f.sku, CAST(b.n AS INTEGER) AS boundary, CAST(SUM(f.qty * i.case_weight) AS DECIMAL(38,8)) AS lbs_at_boundary
FROM fcst_export f JOIN item_master i ON f.sku = i.sku AND i.description IS NOT NULL AND i.description <> ''
JOIN bounds b ON f.start_ts = b.hi
GROUP BY f.sku, b.n

-- Priced export rows once per monthly period containing them (closed bounds).
WITH bounds AS (
  SELECT n, TIMESTAMP '2016-01-01 00:00:00' + INTERVAL (n - 1) MONTH AS lo, TIMESTAMP '2016-01-01 00:00:00' + INTERVAL (n) MONTH AS hi FROM range(1, 25) t(n)
)
SELECT f.sku, f.start_ts, f.qty, CAST(f.qty * i.case_weight AS DECIMAL(31,8)) AS lbs, CAST(b.n AS INTEGER) AS period
FROM fcst_export f JOIN item_master i ON f.sku = i.sku JOIN bounds b ON f.start_ts BETWEEN b.lo AND b.hi

-- Per described SKU and closed monthly period: pounds, the previous period's pounds and the change; no rows count as zero.
WITH bounds AS (
  SELECT n, TIMESTAMP '2016-01-01 00:00:00' + INTERVAL (n - 1) MONTH AS lo, TIMESTAMP '2016-01-01 00:00:00' + INTERVAL (n) MONTH AS hi FROM range(1, 25) t(n)
),
cells AS (
  SELECT f.sku, b.n AS period, SUM(f.qty * i.case_weight) AS lbs
  FROM fcst_export f JOIN item_master i ON f.sku = i.sku AND i.description IS NOT NULL AND i.description <> ''
  JOIN bounds b ON f.start_ts BETWEEN b.lo AND b.hi
  GROUP BY f.sku, b.n
)
, jumps AS (
  SELECT coalesce(c.sku, p.sku) AS sku, coalesce(c.period, p.period + 1) AS period,
         CASE WHEN c.sku IS NULL THEN 0 ELSE c.lbs END AS lbs,
         CASE WHEN c.period = 1 THEN NULL WHEN p.sku IS NULL THEN 0 ELSE p.lbs END AS prev_lbs
  FROM cells c FULL JOIN cells p ON p.sku = c.sku AND p.period = c.period - 1
)
SELECT sku, CAST(period AS INTEGER) AS period, CAST(lbs AS DECIMAL(38,8)) AS lbs,
       CAST(prev_lbs AS DECIMAL(38,8)) AS prev_lbs, CAST(lbs - prev_lbs AS DECIMAL(38,8)) AS change
FROM jumps WHERE period <= 24

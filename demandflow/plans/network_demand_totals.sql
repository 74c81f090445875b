-- Pounds per network and period with the count of SKUs whose pounds are known.
WITH labels AS (
  SELECT term, lower(term) AS pattern, CASE WHEN term = '' THEN 'Biscuit' ELSE upper(term) END AS network
  FROM networks
), matched AS (
  SELECT DISTINCT l.network, i.sku, i.case_weight, i.__rid
  FROM (SELECT *, row_number() OVER () AS __rid FROM item_master) i
  JOIN labels l ON i.description IS NOT NULL AND i.description <> ''
               AND lower(i.description) LIKE '%' || l.pattern || '%'
), bounds AS (
  SELECT n, TIMESTAMP '2016-01-01 00:00:00' + INTERVAL (n - 1) MONTH AS lo, TIMESTAMP '2016-01-01 00:00:00' + INTERVAL (n) MONTH AS hi FROM range(1, 25) t(n)
), cells AS (
  SELECT m.network, f.sku, b.n AS period, f.qty * m.case_weight AS lbs
  FROM fcst_export f
  JOIN matched m ON f.sku = m.sku
  JOIN bounds b ON f.start_ts BETWEEN b.lo AND b.hi
),
per_sku AS (SELECT network, sku, period, SUM(lbs) AS lbs FROM cells GROUP BY network, sku, period)
SELECT network, CAST(period AS INTEGER) AS period, CAST(SUM(lbs) AS DECIMAL(38,8)) AS lbs,
       CAST(COUNT(DISTINCT CASE WHEN lbs IS NOT NULL THEN sku END) AS BIGINT) AS skus
FROM per_sku GROUP BY network, period

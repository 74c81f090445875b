-- Pounds per network, distribution centre, closed monthly period and SKU.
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
)
SELECT m.network, f.loc, CAST(b.n AS INTEGER) AS period, f.sku, CAST(SUM(f.qty * m.case_weight) AS DECIMAL(38,8)) AS lbs
FROM fcst_export f JOIN matched m ON f.sku = m.sku JOIN bounds b ON f.start_ts BETWEEN b.lo AND b.hi
GROUP BY m.network, f.loc, b.n, f.sku

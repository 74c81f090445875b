-- Ten SKUs with the most horizon pounds per network, ties kept.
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
totals AS (SELECT network, sku, SUM(lbs) AS total_lbs FROM cells GROUP BY network, sku HAVING SUM(lbs) IS NOT NULL),
ranked AS (SELECT *, rank() OVER (PARTITION BY network ORDER BY total_lbs DESC) AS sku_rank FROM totals)
SELECT network, sku, CAST(total_lbs AS DECIMAL(38,8)) AS total_lbs, CAST(sku_rank AS INTEGER) AS sku_rank
FROM ranked WHERE sku_rank <= 10

-- Per network and closed monthly period: its pounds, all priced pounds of the period and its share.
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
), net AS (
  SELECT m.network, b.n AS period, SUM(f.qty * m.case_weight) AS lbs
  FROM fcst_export f JOIN matched m ON f.sku = m.sku JOIN bounds b ON f.start_ts BETWEEN b.lo AND b.hi
  GROUP BY m.network, b.n
), company AS (
  SELECT b.n AS period, SUM(f.qty * i.case_weight) AS company_lbs
  FROM fcst_export f JOIN item_master i ON f.sku = i.sku JOIN bounds b ON f.start_ts BETWEEN b.lo AND b.hi
  GROUP BY b.n
)
SELECT n.network, CAST(n.period AS INTEGER) AS period, CAST(n.lbs AS DECIMAL(38,8)) AS lbs,
       CAST(c.company_lbs AS DECIMAL(38,8)) AS company_lbs,
       CASE WHEN c.company_lbs <> 0 THEN CAST(n.lbs AS DOUBLE) / CAST(c.company_lbs AS DOUBLE) END AS share
FROM net n LEFT JOIN company c ON n.period = c.period

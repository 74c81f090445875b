-- Per network and closed monthly period: all pounds, pounds published after the bucket start, late rows and share.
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
),
cells AS (
  SELECT m.network, b.n AS period, f.qty * m.case_weight AS lbs, f.published_at > f.start_ts AS late
  FROM fcst_export f JOIN matched m ON f.sku = m.sku JOIN bounds b ON f.start_ts BETWEEN b.lo AND b.hi
), agg AS (
  SELECT network, period, SUM(lbs) AS lbs, SUM(CASE WHEN late THEN lbs END) AS late_lbs,
         SUM(CASE WHEN late THEN 1 ELSE 0 END) AS late_rows
  FROM cells GROUP BY network, period
)
SELECT network, CAST(period AS INTEGER) AS period, CAST(lbs AS DECIMAL(38,8)) AS lbs,
       CAST(late_lbs AS DECIMAL(38,8)) AS late_lbs, CAST(late_rows AS BIGINT) AS late_rows,
       CASE WHEN lbs <> 0 AND late_rows = 0 THEN 0.0 WHEN lbs <> 0 THEN CAST(CAST(late_lbs AS DOUBLE) / CAST(lbs AS DOUBLE) AS DOUBLE) END AS late_share
FROM agg

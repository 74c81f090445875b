-- Per search term: items matched, matrix rows and total pounds of its network.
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
term_items AS (
  SELECT l.term, COUNT(DISTINCT i.sku) AS matched_items
  FROM item_master i JOIN labels l
    ON i.description IS NOT NULL AND i.description <> '' AND lower(i.description) LIKE '%' || l.pattern || '%'
  GROUP BY l.term
),
per_label AS (SELECT network, COUNT(DISTINCT sku) AS matrix_rows, SUM(lbs) AS total_lbs FROM cells GROUP BY network)
SELECT l.network, l.term, CAST(COALESCE(t.matched_items, 0) AS BIGINT) AS matched_items,
       CAST(COALESCE(p.matrix_rows, 0) AS BIGINT) AS matrix_rows, CAST(p.total_lbs AS DECIMAL(38,8)) AS total_lbs
FROM labels l LEFT JOIN term_items t ON l.term = t.term LEFT JOIN per_label p ON l.network = p.network

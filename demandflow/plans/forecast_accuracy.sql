-- Forecast and shipped cases per feed, SKU, location and month.
WITH f AS (
  SELECT 'fcst_export' AS feed, sku, loc, year(start_ts) AS y, month(start_ts) AS m, sum(qty) AS cases FROM fcst_export GROUP BY ALL
  UNION ALL
  SELECT 'fcst_import', sku, loc, year(start_ts), month(start_ts), sum(qty) FROM fcst_import GROUP BY ALL),
s AS (
  SELECT feed, sku, loc, year(ship_date) AS y, month(ship_date) AS m, sum(cases) AS cases
  FROM shipments, (VALUES ('fcst_export'), ('fcst_import')) t(feed) GROUP BY ALL)
SELECT coalesce(f.feed, s.feed), coalesce(f.sku, s.sku), coalesce(f.loc, s.loc), coalesce(f.y, s.y)::INT, coalesce(f.m, s.m)::INT,
  f.cases, s.cases, coalesce(f.cases, 0) - coalesce(s.cases, 0), abs(coalesce(f.cases, 0) - coalesce(s.cases, 0))
FROM f FULL JOIN s ON f.feed = s.feed AND f.sku IS NOT DISTINCT FROM s.sku AND f.loc IS NOT DISTINCT FROM s.loc
  AND f.y IS NOT DISTINCT FROM s.y AND f.m IS NOT DISTINCT FROM s.m

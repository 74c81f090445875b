-- Monthly cases as forecast two, one and no months before the month, at last, and as shipped.
WITH r AS (SELECT DISTINCT * FROM fcst_export),
seen AS (
  SELECT r.*, t.lag FROM r, (VALUES (0), (1), (2), (-1)) t(lag)
  WHERE t.lag = -1 OR r.published_at <= date_trunc('month', r.start_ts) - to_months(t.lag)),
newest AS (
  SELECT *, max(published_at) OVER (PARTITION BY sku, dmd_group, loc, start_ts, lag) AS last_at FROM seen),
f AS (
  SELECT sku, loc, year(start_ts) AS y, month(start_ts) AS m,
    sum(CASE WHEN lag = 2 THEN qty END) AS lag_2, sum(CASE WHEN lag = 1 THEN qty END) AS lag_1,
    sum(CASE WHEN lag = 0 THEN qty END) AS lag_0, sum(CASE WHEN lag = -1 THEN qty END) AS latest
  FROM newest WHERE published_at = last_at GROUP BY ALL),
s AS (SELECT sku, loc, year(ship_date) AS y, month(ship_date) AS m, sum(cases) AS cases FROM shipments GROUP BY ALL)
SELECT coalesce(f.sku, s.sku), coalesce(f.loc, s.loc), coalesce(f.y, s.y)::INT, coalesce(f.m, s.m)::INT,
  f.lag_2, f.lag_1, f.lag_0, f.latest, s.cases
FROM f FULL JOIN s ON f.sku IS NOT DISTINCT FROM s.sku AND f.loc IS NOT DISTINCT FROM s.loc
  AND f.y IS NOT DISTINCT FROM s.y AND f.m IS NOT DISTINCT FROM s.m

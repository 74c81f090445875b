-- Pounds at the case weight of the time and at the last one, per SKU and month.
WITH syncs AS (SELECT DISTINCT synced_at FROM item_extracts),
f AS (
  SELECT sku, start_ts, qty, coalesce((SELECT max(synced_at) FROM syncs WHERE synced_at <= start_ts), (SELECT min(synced_at) FROM syncs)) AS valid
  FROM fcst_export WHERE sku IS NOT NULL AND start_ts IS NOT NULL),
priced AS (
  SELECT f.sku, f.start_ts, f.qty * e.case_weight AS lbs_then, NULL AS lbs_now
  FROM f JOIN item_extracts e ON e.sku = f.sku AND e.synced_at = f.valid
  UNION ALL
  SELECT f.sku, f.start_ts, NULL, f.qty * e.case_weight
  FROM f JOIN item_extracts e ON e.sku = f.sku AND e.synced_at = (SELECT max(synced_at) FROM syncs))
SELECT sku, year(start_ts)::INT AS y, month(start_ts)::INT AS m, sum(lbs_then), sum(lbs_now), coalesce(sum(lbs_now), 0) - coalesce(sum(lbs_then), 0)
FROM priced GROUP BY sku, y, m

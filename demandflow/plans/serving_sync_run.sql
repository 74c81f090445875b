-- Row counts of both serving tables around a serving run.
WITH new_items AS (
  SELECT COUNT(*) AS n FROM item_master m WHERE NOT EXISTS (SELECT 1 FROM sku_serving s WHERE s.sku IS NOT DISTINCT FROM m.sku)
), groups AS (
  SELECT COUNT(*) AS n FROM (SELECT DISTINCT f.sku, month(f.start_ts), year(f.start_ts)
                             FROM fcst_import f JOIN item_master i ON f.sku = i.sku)
)
SELECT 'sku_serving' AS target, CAST((SELECT COUNT(*) FROM sku_serving) AS BIGINT) AS rows_before,
       CAST((SELECT n FROM new_items) AS BIGINT) AS rows_written,
       CAST((SELECT COUNT(*) FROM sku_serving) + (SELECT n FROM new_items) AS BIGINT) AS rows_after
UNION ALL
SELECT 'fcst_serving', CAST((SELECT COUNT(*) FROM fcst_serving) AS BIGINT),
       CAST((SELECT n FROM groups) AS BIGINT), CAST((SELECT n FROM groups) AS BIGINT)

-- Per feed: forecast codes with no item master row.
SELECT feed, sku, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(SUM(qty) AS DECIMAL(28,4)) AS cases,
       MIN(start_ts) AS first_start, MAX(start_ts) AS last_start
FROM (SELECT 'fcst_export' AS feed, sku, qty, start_ts FROM fcst_export
      UNION ALL SELECT 'fcst_import', sku, qty, start_ts FROM fcst_import) f
WHERE sku IS NOT NULL AND sku NOT IN (SELECT sku FROM item_master)
GROUP BY feed, sku

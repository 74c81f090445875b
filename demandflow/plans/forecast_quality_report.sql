-- Forecast defect counts and shares per feed.
SELECT feed, check_name, CAST(row_count AS BIGINT) AS row_count, CAST(share AS DOUBLE) AS share FROM (
  SELECT 'fcst_export' AS feed, check_name, row_count, row_count / (SELECT COUNT(*) FROM fcst_export) AS share FROM (
    SELECT 'null_sku' AS check_name, (SELECT COUNT(*) FROM fcst_export WHERE sku IS NULL) AS row_count
    UNION ALL SELECT 'unknown_sku', (SELECT COUNT(*) FROM fcst_export f WHERE sku IS NOT NULL AND NOT EXISTS (SELECT 1 FROM item_master m WHERE m.sku = f.sku))
    UNION ALL SELECT 'padded_sku', (SELECT COUNT(*) FROM fcst_export WHERE sku LIKE ' %' OR sku LIKE '% ')
    UNION ALL SELECT 'null_start', (SELECT COUNT(*) FROM fcst_export WHERE start_ts IS NULL)
    UNION ALL SELECT 'null_qty', (SELECT COUNT(*) FROM fcst_export WHERE qty IS NULL)
    UNION ALL SELECT 'negative_qty', (SELECT COUNT(*) FROM fcst_export WHERE qty < 0)
    UNION ALL SELECT 'repeated_row', (SELECT COUNT(*) FROM fcst_export) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM fcst_export))
    UNION ALL SELECT 'boundary_midnight', (SELECT COUNT(*) FROM fcst_export WHERE start_ts = date_trunc('month', start_ts))
    UNION ALL SELECT 'late', (SELECT COUNT(*) FROM fcst_export WHERE published_at > start_ts)
  )
  UNION ALL
  SELECT 'fcst_import' AS feed, check_name, row_count, row_count / (SELECT COUNT(*) FROM fcst_import) AS share FROM (
    SELECT 'null_sku' AS check_name, (SELECT COUNT(*) FROM fcst_import WHERE sku IS NULL) AS row_count
    UNION ALL SELECT 'unknown_sku', (SELECT COUNT(*) FROM fcst_import f WHERE sku IS NOT NULL AND NOT EXISTS (SELECT 1 FROM item_master m WHERE m.sku = f.sku))
    UNION ALL SELECT 'padded_sku', (SELECT COUNT(*) FROM fcst_import WHERE sku LIKE ' %' OR sku LIKE '% ')
    UNION ALL SELECT 'null_start', (SELECT COUNT(*) FROM fcst_import WHERE start_ts IS NULL)
    UNION ALL SELECT 'null_qty', (SELECT COUNT(*) FROM fcst_import WHERE qty IS NULL)
    UNION ALL SELECT 'negative_qty', (SELECT COUNT(*) FROM fcst_import WHERE qty < 0)
    UNION ALL SELECT 'repeated_row', (SELECT COUNT(*) FROM fcst_import) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM fcst_import))
    UNION ALL SELECT 'boundary_midnight', (SELECT COUNT(*) FROM fcst_import WHERE start_ts = date_trunc('month', start_ts))
    UNION ALL SELECT 'late', (SELECT COUNT(*) FROM fcst_import WHERE loaded_at > start_ts)
  )
)

-- Master item codes with no export forecast row, with their import row count.
SELECT m.sku, CAST(COALESCE(COUNT(i.sku), 0) AS BIGINT) AS import_rows
FROM (SELECT DISTINCT sku FROM item_master) m
LEFT JOIN fcst_import i ON i.sku = m.sku
WHERE NOT EXISTS (SELECT 1 FROM fcst_export e WHERE e.sku = m.sku)
GROUP BY m.sku

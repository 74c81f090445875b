-- The serving item table with all columns of the item master, and the item rows with new codes.
WITH details AS (
  SELECT sku, category, uom, pack_count, status, updated_at, row_number() OVER (PARTITION BY sku ORDER BY updated_at DESC NULLS LAST,
    category NULLS LAST, uom NULLS LAST, pack_count NULLS LAST, status NULLS LAST) AS n
  FROM item_master)
SELECT s.sku, s.description, s.case_weight, s.brand, s.segment, d.category, d.uom, d.pack_count, d.status, d.updated_at
FROM sku_serving s LEFT JOIN details d ON d.sku = s.sku AND d.n = 1
UNION ALL
SELECT * FROM item_master m WHERE NOT EXISTS (SELECT 1 FROM sku_serving s WHERE s.sku IS NOT DISTINCT FROM m.sku)

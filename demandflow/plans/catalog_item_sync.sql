-- The serving catalog after a sync: old rows plus all catalog rows of codes it lacked.
SELECT * FROM catalog_serving
UNION ALL
SELECT * FROM item_catalog c WHERE NOT EXISTS (SELECT 1 FROM catalog_serving s WHERE s.item IS NOT DISTINCT FROM c.item)

-- Item codes with more than one master row.
SELECT sku, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM item_master d WHERE d.sku = m.sku)) AS BIGINT) AS versions,
       CAST(COUNT(DISTINCT case_weight) AS BIGINT) AS weights
FROM item_master m GROUP BY sku HAVING COUNT(*) > 1

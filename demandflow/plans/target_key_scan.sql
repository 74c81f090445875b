-- Distinct item codes in the serving item table.
SELECT DISTINCT sku FROM sku_serving

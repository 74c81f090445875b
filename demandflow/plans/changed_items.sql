-- Codes in both tables whose bound values differ.
SELECT DISTINCT m.sku, m.description AS source_description, s.description AS target_description,
       m.case_weight AS source_case_weight, s.case_weight AS target_case_weight,
       m.brand AS source_brand, s.brand AS target_brand, m.segment AS source_segment, s.segment AS target_segment
FROM item_master m JOIN sku_serving s ON m.sku = s.sku
WHERE m.description IS DISTINCT FROM s.description OR m.case_weight IS DISTINCT FROM s.case_weight
   OR m.brand IS DISTINCT FROM s.brand OR m.segment IS DISTINCT FROM s.segment

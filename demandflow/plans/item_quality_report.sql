-- Counts of item master defects.
WITH per_sku AS (
  SELECT sku, COUNT(*) AS n, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM item_master d WHERE d.sku = m.sku)) AS v
  FROM item_master m GROUP BY sku
), flagged AS (SELECT m.*, p.n, p.v FROM item_master m JOIN per_sku p ON m.sku = p.sku),
checks AS (
  SELECT 'repeated_code' AS check_name, sku FROM flagged WHERE n > 1
  UNION ALL SELECT 'conflicting_code', sku FROM flagged WHERE v > 1
  UNION ALL SELECT 'null_description', sku FROM flagged WHERE description IS NULL
  UNION ALL SELECT 'empty_description', sku FROM flagged WHERE description IS NOT NULL AND replace(description, ' ', '') = ''
  UNION ALL SELECT 'null_weight', sku FROM flagged WHERE case_weight IS NULL
  UNION ALL SELECT 'nonpositive_weight', sku FROM flagged WHERE case_weight <= 0
), names AS (
  SELECT * FROM (VALUES ('repeated_code'), ('conflicting_code'), ('null_description'), ('empty_description'),
                        ('null_weight'), ('nonpositive_weight')) t(check_name)
)
SELECT n.check_name, CAST(COUNT(c.check_name) AS BIGINT) AS row_count, CAST(COUNT(DISTINCT c.sku) AS BIGINT) AS codes
FROM names n LEFT JOIN checks c ON n.check_name = c.check_name GROUP BY n.check_name

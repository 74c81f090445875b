-- Versions of each item over the syncs that held them, one row per unbroken run.
WITH syncs AS (
  SELECT synced_at, row_number() OVER (ORDER BY synced_at) AS n, lead(synced_at) OVER (ORDER BY synced_at) AS next_at
  FROM (SELECT DISTINCT synced_at FROM item_extracts)),
held AS (SELECT d.*, s.n, s.next_at FROM (SELECT DISTINCT * FROM item_extracts) d JOIN syncs s USING (synced_at)),
-- A run starts where the sync before does not hold the version.
starts AS (
  SELECT h.* FROM held h WHERE NOT EXISTS (
    SELECT 1 FROM held p WHERE p.n = h.n - 1 AND p.sku = h.sku AND p.description IS NOT DISTINCT FROM h.description
      AND p.case_weight IS NOT DISTINCT FROM h.case_weight AND p.brand IS NOT DISTINCT FROM h.brand
      AND p.segment IS NOT DISTINCT FROM h.segment)),
ends AS (
  SELECT h.* FROM held h WHERE NOT EXISTS (
    SELECT 1 FROM held p WHERE p.n = h.n + 1 AND p.sku = h.sku AND p.description IS NOT DISTINCT FROM h.description
      AND p.case_weight IS NOT DISTINCT FROM h.case_weight AND p.brand IS NOT DISTINCT FROM h.brand
      AND p.segment IS NOT DISTINCT FROM h.segment))
SELECT s.sku, s.description, s.case_weight, s.brand, s.segment, s.synced_at AS valid_from, arg_min(struct_pack(t := e.next_at), e.n).t AS valid_to
FROM starts s JOIN ends e ON e.n >= s.n AND e.sku = s.sku AND e.description IS NOT DISTINCT FROM s.description
  AND e.case_weight IS NOT DISTINCT FROM s.case_weight AND e.brand IS NOT DISTINCT FROM s.brand
  AND e.segment IS NOT DISTINCT FROM s.segment
GROUP BY s.sku, s.description, s.case_weight, s.brand, s.segment, s.synced_at

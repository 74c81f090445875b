-- Distinct rows of each export bucket with its latest publication time.
SELECT DISTINCT * FROM (
  SELECT * FROM fcst_export
  QUALIFY rank() OVER (PARTITION BY sku, dmd_group, loc, start_ts ORDER BY published_at DESC NULLS LAST) = 1)

-- Export buckets carried by more than one row, with rows, distinct quantities, cases and publication span.
SELECT sku, dmd_group, loc, start_ts, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(DISTINCT qty) AS BIGINT) AS quantities, CAST(SUM(qty) AS DECIMAL(28,4)) AS cases,
       MIN(published_at) AS first_published, MAX(published_at) AS last_published
FROM fcst_export
GROUP BY sku, dmd_group, loc, start_ts
HAVING COUNT(*) > 1

-- Cases per SKU and month in the export feed against the import feed.
WITH e AS (
  SELECT sku, CAST(year(start_ts) AS INTEGER) AS cal_year, CAST(month(start_ts) AS INTEGER) AS cal_month, SUM(qty) AS c
  FROM fcst_export WHERE sku IS NOT NULL GROUP BY ALL
), i AS (
  SELECT sku, CAST(year(start_ts) AS INTEGER) AS cal_year, CAST(month(start_ts) AS INTEGER) AS cal_month, SUM(qty) AS c
  FROM fcst_import WHERE sku IS NOT NULL GROUP BY ALL
)
SELECT COALESCE(e.sku, i.sku) AS sku, COALESCE(e.cal_year, i.cal_year) AS cal_year, COALESCE(e.cal_month, i.cal_month) AS cal_month,
       CAST(e.c AS DECIMAL(28,4)) AS export_cases, CAST(i.c AS DECIMAL(28,4)) AS import_cases,
       CAST(COALESCE(e.c, 0) - COALESCE(i.c, 0) AS DECIMAL(29,4)) AS diff
FROM e FULL OUTER JOIN i
  ON e.sku = i.sku AND e.cal_year IS NOT DISTINCT FROM i.cal_year AND e.cal_month IS NOT DISTINCT FROM i.cal_month

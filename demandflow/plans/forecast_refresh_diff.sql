-- Old versus new monthly cases and pounds per SKU.
WITH new AS (
  SELECT f.sku, CAST(month(f.start_ts) AS INTEGER) AS cal_month, CAST(year(f.start_ts) AS INTEGER) AS cal_year,
         SUM(f.qty) AS new_cases, SUM(f.qty * i.case_weight) AS new_lbs
  FROM fcst_import f JOIN item_master i ON f.sku = i.sku
  GROUP BY f.sku, month(f.start_ts), year(f.start_ts)
), old AS (
  SELECT sku, cal_month, cal_year, SUM(cases) AS old_cases, SUM(lbs) AS old_lbs
  FROM (SELECT DISTINCT sku, cal_month, cal_year, cases, lbs FROM fcst_serving)
  GROUP BY sku, cal_month, cal_year
)
SELECT COALESCE(o.sku, n.sku) AS sku, COALESCE(o.cal_month, n.cal_month) AS cal_month,
       COALESCE(o.cal_year, n.cal_year) AS cal_year,
       CAST(o.old_cases AS DECIMAL(38,4)) AS old_cases, CAST(n.new_cases AS DECIMAL(28,4)) AS new_cases,
       CAST(o.old_lbs AS DECIMAL(38,8)) AS old_lbs, CAST(n.new_lbs AS DECIMAL(38,8)) AS new_lbs,
       CASE WHEN o.sku IS NULL THEN 'added' WHEN n.sku IS NULL THEN 'removed'
            WHEN o.old_cases IS NOT DISTINCT FROM n.new_cases AND o.old_lbs IS NOT DISTINCT FROM n.new_lbs THEN 'same'
            ELSE 'changed' END AS change
FROM old o FULL OUTER JOIN new n
  ON o.sku = n.sku AND o.cal_month IS NOT DISTINCT FROM n.cal_month AND o.cal_year IS NOT DISTINCT FROM n.cal_year

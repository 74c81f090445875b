-- Serving items with the list of their monthly forecasts, oldest first, nulls last.
SELECT i.sku, i.description, i.case_weight, i.brand, i.segment,
  coalesce((SELECT list(struct_pack(cal_year := f.cal_year, cal_month := f.cal_month, cases := f.cases, lbs := f.lbs)
      ORDER BY f.cal_year NULLS LAST, f.cal_month NULLS LAST, f.cases NULLS LAST, f.lbs NULLS LAST)
    FROM (SELECT DISTINCT * FROM fcst_serving) f WHERE f.sku = i.sku), []) AS months
FROM (SELECT DISTINCT * FROM sku_serving) i

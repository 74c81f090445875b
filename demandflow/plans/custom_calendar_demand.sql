-- Pounds per SKU for the periods of every boundary calendar (closed bounds).
WITH periods AS (
  SELECT a.calendar, a.seq AS period, strptime(a.bound_text, '%m/%d/%Y')::DATE AS period_start,
         strptime(b.bound_text, '%m/%d/%Y')::DATE AS period_end, a.bound_text AS start_text
  FROM period_bounds a JOIN period_bounds b ON a.calendar = b.calendar AND b.seq = a.seq + 1
)
SELECT p.calendar, CAST(p.period AS INTEGER) AS period, p.period_start, p.period_end, f.sku,
       CAST(SUM(f.qty * i.case_weight) AS DECIMAL(38,8)) AS lbs
FROM fcst_export f JOIN item_master i ON f.sku = i.sku AND i.description IS NOT NULL AND i.description <> ''
JOIN periods p ON f.start_ts BETWEEN CAST(p.period_start AS TIMESTAMP) AND CAST(p.period_end AS TIMESTAMP)
GROUP BY p.calendar, p.period, p.period_start, p.period_end, f.sku

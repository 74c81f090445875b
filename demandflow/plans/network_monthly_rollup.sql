-- Monthly cases and pounds per SKU for each network's items.
WITH labels AS (
  SELECT term, lower(term) AS pattern, CASE WHEN term = '' THEN 'Biscuit' ELSE upper(term) END AS network
  FROM networks
), matched AS (
  SELECT DISTINCT l.network, i.sku, i.case_weight, i.__rid
  FROM (SELECT *, row_number() OVER () AS __rid FROM item_master) i
  JOIN labels l ON i.description IS NOT NULL AND i.description <> ''
               AND lower(i.description) LIKE '%' || l.pattern || '%'
)
SELECT m.network, f.sku, CAST(month(f.start_ts) AS INTEGER) AS cal_month, CAST(year(f.start_ts) AS INTEGER) AS cal_year,
       CAST(SUM(f.qty) AS DECIMAL(28,4)) AS cases, CAST(SUM(f.qty * m.case_weight) AS DECIMAL(38,8)) AS lbs
FROM fcst_import f JOIN matched m ON f.sku = m.sku
GROUP BY m.network, f.sku, month(f.start_ts), year(f.start_ts)

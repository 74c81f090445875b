-- Monthly pounds per product group of the alternative catalog, at four depths.
WITH priced AS (
  SELECT f.sku, year(f.start_ts) AS y, month(f.start_ts) AS m, f.qty * i.case_weight AS lbs
  FROM fcst_export f JOIN item_master i ON f.sku = i.sku),
levels AS (
  SELECT item, upper(trim(level_code, ' ')) AS a, upper(trim(segment_desc, ' ')) AS b, upper(trim(category_desc, ' ')) AS c,
    upper(trim(load_group, ' ')) AS d FROM item_catalog WHERE item IS NOT NULL
  UNION ALL
  SELECT DISTINCT sku, NULL, NULL, NULL, NULL FROM priced WHERE sku NOT IN (SELECT item FROM item_catalog WHERE item IS NOT NULL)),
groups AS (
  SELECT DISTINCT item, depth, a, CASE WHEN depth >= 2 THEN b END AS b, CASE WHEN depth >= 3 THEN c END AS c,
    CASE WHEN depth >= 4 THEN d END AS d
  FROM levels, (VALUES (1), (2), (3), (4)) t(depth))
SELECT depth, a, b, c, d, y::INT, m::INT, sum(lbs), count(DISTINCT sku) FROM priced JOIN groups ON sku = item
GROUP BY depth, a, b, c, d, y, m

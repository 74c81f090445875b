-- Items each search term selects.
WITH labels AS (
  SELECT term, lower(term) AS pattern, CASE WHEN term = '' THEN 'Biscuit' ELSE upper(term) END AS network
  FROM networks
)
SELECT l.network, l.term, i.sku, i.description
FROM item_master i JOIN labels l
  ON i.description IS NOT NULL AND i.description <> '' AND lower(i.description) LIKE '%' || l.pattern || '%'

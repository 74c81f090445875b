-- Item codes that fall into two or more networks.
WITH labels AS (
  SELECT term, lower(term) AS pattern, CASE WHEN term = '' THEN 'Biscuit' ELSE upper(term) END AS network
  FROM networks
),
pairs AS (
  SELECT DISTINCT i.sku, l.network FROM item_master i JOIN labels l
    ON i.description IS NOT NULL AND i.description <> '' AND lower(i.description) LIKE '%' || l.pattern || '%'
)
SELECT sku, CAST(COUNT(*) AS INTEGER) AS networks, list_sort(list(network)) AS labels
FROM pairs GROUP BY sku HAVING COUNT(*) >= 2

-- The alternative catalog ranked by item code, ties sharing a rank, null codes last.
SELECT CAST(rank() OVER (ORDER BY item NULLS LAST) AS INTEGER) AS rn, * FROM item_catalog

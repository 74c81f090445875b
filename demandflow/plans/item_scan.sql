-- The whole item master in item code order.
SELECT * FROM item_master ORDER BY sku

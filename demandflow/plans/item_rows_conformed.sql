-- Item master rows bound by position to the serving item table.
SELECT sku, description, case_weight, brand, segment FROM item_master

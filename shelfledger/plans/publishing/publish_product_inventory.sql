-- builds on: daily_inventory, product_daily_snapshot
SELECT date, location_code, variant_id, product_name AS product_title, macro_category, micro_category,
       target_selection, supplier_status, inventory_quantity
FROM product_daily_snapshot LEFT JOIN daily_inventory USING (date, variant_id)

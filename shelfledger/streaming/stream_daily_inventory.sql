-- builds on: daily_inventory
SELECT date, location_code, variant_id, location_id, msa, inventory_quantity FROM daily_inventory

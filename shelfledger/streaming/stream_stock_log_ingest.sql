-- builds on: stock_instants
SELECT DISTINCT inventory_item_id, location_id, updated_at, available, read_at FROM stock_instants

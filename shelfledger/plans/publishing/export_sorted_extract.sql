-- builds on: location_sku_daily
SELECT row_number() OVER (ORDER BY location_id, date, variant_id) AS row_position, location_id, date, variant_id,
       location_code, inventory_quantity, net_quantity, net_7_days
FROM location_sku_daily

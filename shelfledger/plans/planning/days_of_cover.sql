-- builds on: location_sku_daily
SELECT date, location_id, variant_id, inventory_quantity, net_7_days,
       if(net_7_days > 0, 7 * greatest(inventory_quantity, 0) / net_7_days, NULL) AS cover_days,
       CASE WHEN inventory_quantity <= 0 THEN 'out' WHEN cover_days IS NULL THEN 'idle'
            WHEN cover_days < 3 THEN 'low' WHEN cover_days > 28 THEN 'excess' ELSE 'ok' END AS status
FROM location_sku_daily
WHERE inventory_quantity IS NOT NULL AND net_7_days IS NOT NULL

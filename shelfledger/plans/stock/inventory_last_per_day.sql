-- builds on: inventory_intervals
SELECT DISTINCT *
FROM inventory_intervals
WHERE variant_id IS NOT NULL AND location_code NOT IN ('MIA-027 Warehouse Receiving', 'GVA-Training')
QUALIFY start_timestamp = max(start_timestamp) OVER (PARTITION BY location_code, variant_id, start_date)

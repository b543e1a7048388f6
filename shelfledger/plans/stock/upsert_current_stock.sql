-- builds on: stock_instants
SELECT location_id, inventory_item_id, read_at, cast(available AS BIGINT) AS quantity,
       _sdc_batched_at AS first_arrived_at
FROM stock_instants
WHERE read_at IS NOT NULL AND available IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY location_id, inventory_item_id ORDER BY read_at DESC, available DESC, _sdc_batched_at
) = 1

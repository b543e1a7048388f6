-- builds on: stock_movements
WITH steps AS (
    SELECT location_id, inventory_item_id, read_at,
           greatest(quantity, 0) - greatest(coalesce(previous_quantity, 0), 0) AS rise
    FROM stock_movements
), balances AS (
    SELECT *,
           sum(greatest(rise, 0)) OVER (PARTITION BY location_id, inventory_item_id ORDER BY read_at) AS received,
           sum(greatest(-rise, 0)) OVER (PARTITION BY location_id, inventory_item_id) AS used
    FROM steps
)
SELECT location_id, inventory_item_id, read_at AS received_at, rise AS units_received,
       cast(least(rise, received - used) AS BIGINT) AS units_left,
       cast(DATE '2020-12-21' - cast(read_at AS DATE) AS INT) AS age_days
FROM balances
WHERE rise > 0 AND received > used

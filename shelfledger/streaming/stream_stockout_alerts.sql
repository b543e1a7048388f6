-- builds on: stock_movements
WITH followed AS (
    SELECT *, min(read_at) FILTER (quantity > 0) OVER (
                  PARTITION BY location_id, inventory_item_id ORDER BY read_at DESC
              ) AS cleared_at
    FROM stock_movements
)
SELECT location_id, inventory_item_id, read_at AS out_at, previous_quantity AS quantity_before, cleared_at,
       date_diff('second', read_at, cleared_at) AS seconds_out
FROM followed
WHERE quantity <= 0 AND previous_quantity > 0

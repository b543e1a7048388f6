-- builds on: stock_instants
WITH readings AS (
    SELECT location_id, inventory_item_id, read_at, cast(max(available) AS BIGINT) AS quantity
    FROM stock_instants
    WHERE read_at IS NOT NULL AND available IS NOT NULL
    GROUP BY ALL
), linked AS (
    SELECT *, lag(quantity) OVER item AS previous_quantity, quantity - lag(quantity) OVER item AS quantity_change,
           lead(read_at) OVER item AS next_read_at
    FROM readings
    WINDOW item AS (PARTITION BY location_id, inventory_item_id ORDER BY read_at)
)
SELECT *,
       CASE sign(quantity_change) WHEN 1 THEN 'increase' WHEN -1 THEN 'decrease' WHEN 0 THEN 'none'
            ELSE 'opening' END AS movement
FROM linked

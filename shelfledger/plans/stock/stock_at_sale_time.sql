-- builds on: net_order_lines, stock_movements
WITH sales AS (
    SELECT line_id, sales_location_id, variant_id, local_order_timestamp + INTERVAL 4 HOUR AS sold_at,
           sales_quantity, inventory_item_id
    FROM net_order_lines LEFT JOIN product_variants ON id = variant_id
)
SELECT sales.* EXCLUDE (inventory_item_id), read_at, quantity AS stock_before, sales_quantity > quantity AS oversold
FROM sales
ASOF LEFT JOIN stock_movements stock
  ON stock.location_id = sales_location_id AND stock.inventory_item_id = sales.inventory_item_id
 AND sold_at >= read_at

-- builds on: daily_inventory, product_history
SELECT date, location_id, macro_category, count(*) AS variant_count, cast(sum(inventory_quantity) AS BIGINT) AS units,
       cast(coalesce(sum(inventory_quantity * unit_cost), 0) AS DECIMAL(38, 4)) AS stock_value,
       cast(sum(if(unit_cost IS NULL, inventory_quantity, 0)) AS BIGINT) AS uncosted_units
FROM daily_inventory stock
ASOF LEFT JOIN product_history version ON version.variant_id = stock.variant_id AND date >= valid_from
WHERE inventory_quantity > 0
GROUP BY ALL

-- builds on: stock_movements
WITH medians AS (
    SELECT location_id, inventory_item_id, quantile_disc(quantity, 0.5) AS median_quantity
    FROM stock_movements
    GROUP BY ALL
    HAVING count(*) >= 5
), distances AS (
    SELECT *, abs(quantity - median_quantity) AS distance
    FROM stock_movements JOIN medians USING (location_id, inventory_item_id)
), deviations AS (
    SELECT location_id, inventory_item_id, quantile_disc(distance, 0.5) AS median_deviation
    FROM distances
    GROUP BY ALL
)
SELECT location_id, inventory_item_id, read_at, quantity, median_quantity, median_deviation
FROM distances JOIN deviations USING (location_id, inventory_item_id)
WHERE distance > 20 AND distance > 10 * median_deviation

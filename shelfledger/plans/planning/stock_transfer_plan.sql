-- builds on: location_sku_daily
WITH shelves AS (
    SELECT msa, variant_id, location_id, greatest(inventory_quantity, 0) - greatest(net_28_days, 0) AS surplus,
           (greatest(net_28_days, 0) + 3) // 4 - greatest(inventory_quantity, 0) AS need
    FROM location_sku_daily
    WHERE date = DATE '2020-12-20' AND inventory_quantity IS NOT NULL AND net_28_days IS NOT NULL
), givers AS (
    SELECT *, sum(surplus) OVER (PARTITION BY msa, variant_id ORDER BY surplus DESC, location_id) AS given
    FROM shelves
    WHERE surplus > 0
), takers AS (
    SELECT *, sum(need) OVER (PARTITION BY msa, variant_id ORDER BY need DESC, location_id) AS taken
    FROM shelves
    WHERE need > 0
)
SELECT msa, variant_id, givers.location_id AS from_location_id, takers.location_id AS to_location_id,
       cast(least(given, taken) - greatest(given - givers.surplus, taken - takers.need) AS BIGINT) AS units
FROM givers JOIN takers USING (msa, variant_id)
WHERE units > 0

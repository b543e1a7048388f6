-- builds on: location_sku_daily
WITH demand AS (
    SELECT location_id, variant_id, avg(sales_quantity) AS mean_demand, stddev_samp(sales_quantity) AS demand_stddev
    FROM location_sku_daily
    WHERE date BETWEEN DATE '2020-11-22' AND DATE '2020-12-19'
    GROUP BY ALL
    HAVING count(*) >= 7
)
SELECT location_id, variant_id, greatest(inventory_quantity, 0) AS on_hand, mean_demand, demand_stddev,
       1.65 * demand_stddev * sqrt(10) AS safety_stock,
       cast(ceil(round(10 * mean_demand + safety_stock, 6)) AS BIGINT) AS target_level,
       greatest(target_level - on_hand, 0) AS order_quantity
FROM location_sku_daily JOIN demand USING (location_id, variant_id)
WHERE date = DATE '2020-12-20' AND inventory_quantity IS NOT NULL

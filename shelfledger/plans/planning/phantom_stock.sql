-- builds on: location_sku_daily
WITH days AS (
    SELECT *, count(*) FILTER (sales_quantity > 0) OVER (PARTITION BY variant_id, date) AS selling_shops
    FROM location_sku_daily
    WHERE date <= DATE '2020-12-20' AND (inventory_quantity > 0 OR sales_quantity > 0)
), sellers AS (
    SELECT location_id, variant_id, max(date) AS last_sale_date, count(*) AS selling_days
    FROM days
    WHERE sales_quantity > 0
    GROUP BY ALL
), shelves AS (
    SELECT sellers.*, max(inventory_quantity) FILTER (date = DATE '2020-12-20') AS on_hand,
           count(*) FILTER (date > last_sale_date) AS quiet_days, count(*) FILTER (date <= last_sale_date) AS tries,
           cast(sum(if(date > last_sale_date, selling_shops, 0)) AS BIGINT) AS sales_elsewhere,
           sum(if(date > last_sale_date, 0, selling_shops)) AS earlier_sales
    FROM sellers JOIN days USING (location_id, variant_id)
    GROUP BY ALL
)
SELECT location_id, variant_id, last_sale_date, on_hand, selling_days, quiet_days, sales_elsewhere,
       greatest(pow(1 - (selling_days + 1) / (tries + 2), quiet_days),
                pow(1 - selling_days / (earlier_sales + 1), sales_elsewhere)) AS chance
FROM shelves
WHERE on_hand > 0 AND selling_days >= 5 AND chance < 0.001

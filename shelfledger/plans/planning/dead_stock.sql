-- builds on: location_sku_daily, product_history
WITH shelves AS (
    SELECT location_id, variant_id, max(inventory_quantity) FILTER (date = DATE '2020-12-20') AS on_hand,
           max(date) FILTER (sales_quantity > 0) AS last_sale_date
    FROM location_sku_daily
    GROUP BY ALL
    HAVING count(*) FILTER (
        date BETWEEN DATE '2020-11-23' AND DATE '2020-12-20' AND inventory_quantity > 0 AND sales_quantity = 0
    ) = 28
)
SELECT shelves.*, supplier_status, unit_cost, cast(on_hand * unit_cost AS DECIMAL(38, 4)) AS tied_up_value
FROM shelves LEFT JOIN (SELECT * FROM product_history WHERE is_current) USING (variant_id)

-- builds on: location_sku_daily
WITH days AS (
    SELECT today.location_id, today.variant_id, today.sales_quantity,
           today.inventory_quantity <= 0 AND yesterday.inventory_quantity <= 0 AS is_empty,
           today.inventory_quantity > 0 AND yesterday.inventory_quantity > 0 AS is_stocked
    FROM location_sku_daily today
    JOIN location_sku_daily yesterday
      ON yesterday.location_id = today.location_id AND yesterday.variant_id = today.variant_id
     AND yesterday.date = today.date - 1
), shelves AS (
    SELECT location_id, variant_id, count(*) FILTER (is_empty) AS empty_days,
           count(*) FILTER (is_stocked) AS stocked_days,
           cast(sum(if(is_stocked, sales_quantity, 0)) AS BIGINT) AS stocked_units
    FROM days
    GROUP BY ALL
)
SELECT *, stocked_units / nullif(stocked_days, 0) AS daily_rate, daily_rate * empty_days AS lost_units
FROM shelves
WHERE empty_days > 0

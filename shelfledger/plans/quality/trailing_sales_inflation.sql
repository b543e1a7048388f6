-- builds on: publish_daily_inventory_sales, location_sku_daily
WITH shown AS (
    SELECT DISTINCT date, location_id, variant_id, last_7_days_sku_sales AS shown FROM publish_daily_inventory_sales
)
SELECT date, location_id, count(*) AS shelf_count, count(*) FILTER (shown <> net_7_days) AS misstated_shelves,
       cast(sum(shown) AS DECIMAL(38, 0)) AS shown_units, cast(sum(net_7_days) AS BIGINT) AS true_units,
       shown_units / nullif(true_units, 0) AS inflation
FROM location_sku_daily JOIN shown USING (date, location_id, variant_id)
WHERE net_7_days IS NOT NULL
GROUP BY date, location_id

-- builds on: publish_product_inventory, publish_hourly_variant_sales, publish_daily_inventory_sales
WITH published(table_name, date, variant_id, quantity) AS (
    SELECT 'product_inventory', date, variant_id, inventory_quantity FROM publish_product_inventory
    UNION ALL
    SELECT 'hourly_variant_sales', cast(local_order_timestamp AS DATE), variant_id, net_sales_quantity
    FROM publish_hourly_variant_sales
    UNION ALL
    SELECT 'daily_inventory_sales', date, variant_id, last_7_days_sku_sales FROM publish_daily_inventory_sales
)
SELECT table_name, date, count(*) AS row_count, count(DISTINCT variant_id) AS variant_count,
       cast(sum(quantity) AS DECIMAL(38, 0)) AS quantity_total
FROM published
GROUP BY ALL

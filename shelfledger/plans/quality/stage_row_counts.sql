-- builds on: inventory_sales_master
SELECT 'inventory_updates' AS stage, count(*) AS row_count, count(DISTINCT variant_id) AS variant_count,
       cast(NULL AS BIGINT) AS missing_selection
FROM inventory_updates
UNION ALL
SELECT 'inventory_last_per_day', count(*), count(DISTINCT variant_id), NULL FROM inventory_last_per_day
UNION ALL
SELECT 'daily_inventory', count(*), count(DISTINCT variant_id), NULL FROM daily_inventory
UNION ALL
SELECT 'product_daily_snapshot', count(*), count(DISTINCT variant_id), count(*) - count(target_selection)
FROM product_daily_snapshot
UNION ALL
SELECT 'sales_fact', count(*), count(DISTINCT variant_id), count(*) - count(target_selection) FROM sales_fact
UNION ALL
SELECT 'sales_day_totals', count(*), count(DISTINCT variant_id), NULL FROM sales_day_totals
UNION ALL
SELECT 'inventory_sales_master', count(*), count(DISTINCT variant_id), count(*) - count(target_selection)
FROM inventory_sales_master

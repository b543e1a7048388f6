-- builds on: daily_inventory, sales_day_totals, unlocated_sales_grid, product_daily_snapshot
WITH buyers AS (
    SELECT DISTINCT * RENAME (sales_location_id AS location_id, local_order_date AS date) FROM sales_day_totals
), shown AS (
    SELECT date, day_of_week, location_code, location_id, msa, variant_id, inventory_quantity,
           current_inventory_indicator, sku_price, customer_name,
           coalesce(sales_quantity, 0) AS sku_sales_quantity, coalesce(refund_quantity, 0) AS sku_refund_quantity
    FROM daily_inventory LEFT JOIN buyers USING (date, location_id, variant_id)
    UNION BY NAME
    SELECT * FROM unlocated_sales_grid
)
SELECT date, date - 7 AS last_7_days_begin, date - 3 AS last_3_days_begin, date - 28 AS last_28_days_begin,
       shown.* EXCLUDE (date), product_name AS product_title, target_selection, macro_category, micro_category,
       cast(unit_cost AS DOUBLE) AS unit_cost
FROM shown LEFT JOIN product_daily_snapshot USING (date, variant_id)

-- builds on: sales_fact
SELECT sales_location_id, local_order_date, variant_id,
       cast(sum(sales_quantity) OVER shelf_day AS BIGINT) AS sales_quantity,
       cast(sum(refund_quantity) OVER shelf_day AS BIGINT) AS refund_quantity,
       if(sales_location_id IS NULL, NULL, sku_price) AS sku_price,
       if(sales_location_id IS NULL, NULL, customer_name) AS customer_name,
       sales_location_id IS NOT NULL AS located
FROM sales_fact
WINDOW shelf_day AS (PARTITION BY sales_location_id, local_order_date, variant_id)
QUALIFY sales_location_id IS NOT NULL OR row_number() OVER shelf_day = 1

-- builds on: multiplied_lines
SELECT order_id, line_id, customer_name, sales_location_id, local_order_timestamp, local_order_date, variant_id,
       product_title, target_selection, macro_category, micro_category, cast(sku_price AS DOUBLE) AS sku_price,
       sales_quantity, refund_quantity, cast(unit_cost AS DOUBLE) AS unit_cost
FROM multiplied_lines

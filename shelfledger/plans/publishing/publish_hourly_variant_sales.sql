-- builds on: sales_fact
SELECT sales_location_id, name AS location_code,
       CASE starts_with(name, 'MIA') WHEN true THEN 'Miami' WHEN false THEN 'New MSA' END AS msa,
       local_order_timestamp, variant_id, product_title, target_selection, macro_category, micro_category, sku_price,
       cast(sum(sales_quantity) AS BIGINT) AS sales_quantity, cast(sum(refund_quantity) AS BIGINT) AS refund_quantity,
       cast(sum(sales_quantity - refund_quantity) AS BIGINT) AS net_sales_quantity
FROM sales_fact LEFT JOIN locations ON id = sales_location_id
GROUP BY ALL

-- builds on: net_order_lines
SELECT date_trunc('hour', local_order_timestamp) AS hour_start, sales_location_id, variant_id, count(*) AS line_count,
       cast(sum(sales_quantity) AS BIGINT) AS units, coalesce(sum(gross_sales), 0) AS gross_sales
FROM net_order_lines
GROUP BY ALL

-- builds on: net_order_lines
SELECT cast(date_trunc('month', local_order_date) AS DATE) AS month_start,
       nullif(lower(trim(vendor, ' ')), '') AS vendor,
       count(*) AS line_count, count(*) FILTER (refund_quantity > 0) AS refunded_lines,
       count(*) FILTER (refund_quantity > sales_quantity) AS over_refunded_lines,
       cast(sum(sales_quantity) AS BIGINT) AS units_sold, cast(sum(refund_quantity) AS BIGINT) AS units_refunded,
       sum(refunds) AS refunds, sum(refund_quantity) / nullif(sum(sales_quantity), 0) AS refund_rate
FROM net_order_lines JOIN order_line_items ON id = line_id
GROUP BY ALL

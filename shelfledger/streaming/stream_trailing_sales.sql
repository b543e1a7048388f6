-- builds on: net_order_lines, report_dates
SELECT date, sales_location_id AS location_id, variant_id,
       cast(sum(if(local_order_date >= date - 3, net_quantity, 0)) AS BIGINT) AS net_3_days,
       cast(sum(net_quantity) AS BIGINT) AS net_7_days
FROM report_dates JOIN net_order_lines ON local_order_date >= date - 7 AND local_order_date < date
WHERE date >= DATE '2020-09-16' AND sales_location_id IS NOT NULL
GROUP BY ALL

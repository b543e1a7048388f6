-- builds on: daily_inventory, net_order_lines
WITH sold AS (
    SELECT local_order_date AS date, sales_location_id AS location_id, variant_id,
           cast(sum(sales_quantity) AS BIGINT) AS units, cast(sum(refund_quantity) AS BIGINT) AS returned
    FROM net_order_lines
    GROUP BY ALL
), days AS (
    SELECT date, location_id, location_code, msa, variant_id, inventory_quantity, coalesce(units, 0) AS sales_quantity,
           coalesce(returned, 0) AS refund_quantity, coalesce(units - returned, 0) AS net_quantity
    FROM daily_inventory LEFT JOIN sold USING (date, location_id, variant_id)
)
SELECT *,
       if(date < DATE '2020-09-12', NULL, cast(sum(net_quantity) OVER last_3 AS BIGINT)) AS net_3_days,
       if(date < DATE '2020-09-16', NULL, cast(sum(net_quantity) OVER last_7 AS BIGINT)) AS net_7_days,
       if(date < DATE '2020-10-07', NULL, cast(sum(net_quantity) OVER last_28 AS BIGINT)) AS net_28_days
FROM days
WINDOW shelf AS (PARTITION BY location_id, variant_id ORDER BY date),
       last_3 AS (shelf RANGE BETWEEN INTERVAL 3 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING),
       last_7 AS (shelf RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING),
       last_28 AS (shelf RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)

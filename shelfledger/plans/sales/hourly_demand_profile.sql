-- builds on: net_order_lines
WITH cells AS (
    SELECT sales_location_id, hour(local_order_timestamp) AS hour, isodow(local_order_date) AS weekday, sales_quantity
    FROM net_order_lines
    UNION ALL
    SELECT sales_location_id, unnest(range(24)), 1, 0 FROM (SELECT DISTINCT sales_location_id FROM net_order_lines)
), hours AS (
    SELECT sales_location_id, cast(hour AS INT) AS hour_of_day,
           cast(sum(if(weekday = 1, sales_quantity, 0)) AS BIGINT) AS monday,
           cast(sum(if(weekday = 2, sales_quantity, 0)) AS BIGINT) AS tuesday,
           cast(sum(if(weekday = 3, sales_quantity, 0)) AS BIGINT) AS wednesday,
           cast(sum(if(weekday = 4, sales_quantity, 0)) AS BIGINT) AS thursday,
           cast(sum(if(weekday = 5, sales_quantity, 0)) AS BIGINT) AS friday,
           cast(sum(if(weekday = 6, sales_quantity, 0)) AS BIGINT) AS saturday,
           cast(sum(if(weekday = 7, sales_quantity, 0)) AS BIGINT) AS sunday,
           cast(sum(sales_quantity) AS BIGINT) AS units
    FROM cells
    GROUP BY ALL
)
SELECT *, units / nullif(sum(units) OVER (PARTITION BY sales_location_id), 0) AS hour_share FROM hours

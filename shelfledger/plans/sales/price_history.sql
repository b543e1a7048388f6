-- builds on: net_order_lines
WITH paid AS (
    SELECT variant_id, local_order_date AS date, sku_price AS price, count(*) AS lines, sum(sales_quantity) AS units
    FROM net_order_lines
    WHERE sku_price > 0
    GROUP BY ALL
), days AS (
    SELECT variant_id, date, first(price ORDER BY lines DESC, price DESC) AS price, sum(units) AS units
    FROM paid
    GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY variant_id ORDER BY date)
              - row_number() OVER (PARTITION BY variant_id, price ORDER BY date) AS run
    FROM days
)
SELECT variant_id, min(date) AS first_date, max(date) AS last_date, count(*) AS selling_days, price,
       lag(price) OVER (PARTITION BY variant_id ORDER BY min(date)) AS previous_price,
       cast(sum(units) AS BIGINT) AS units
FROM runs
GROUP BY variant_id, price, run

-- builds on: net_order_lines
WITH weeks AS (
    SELECT cast(date_trunc('week', local_order_date) AS DATE) AS week_start, sales_location_id, name AS location_code,
           count(DISTINCT order_id) AS order_count, count(DISTINCT customer_name) AS buyer_count,
           count(DISTINCT variant_id) AS variant_count, cast(sum(net_quantity) AS BIGINT) AS net_units,
           sum(discounts) AS discounts, coalesce(sum(net_sales), 0) AS net_sales
    FROM net_order_lines LEFT JOIN locations ON id = sales_location_id
    GROUP BY ALL
)
SELECT weeks.*,
       if(earlier.net_sales > 0, (weeks.net_sales - earlier.net_sales) / earlier.net_sales, NULL) AS sales_growth
FROM weeks
LEFT JOIN weeks earlier
  ON earlier.week_start = weeks.week_start - 7
 AND earlier.sales_location_id IS NOT DISTINCT FROM weeks.sales_location_id

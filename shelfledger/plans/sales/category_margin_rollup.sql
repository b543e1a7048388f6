-- builds on: net_order_lines, product_history
WITH costed AS (
    SELECT cast(date_trunc('month', local_order_date) AS DATE) AS month_start, macro_category, micro_category,
           net_quantity, net_sales, if(net_sales IS NULL, NULL, trunc(unit_cost * net_quantity, 2)) AS cost
    FROM net_order_lines line
    ASOF LEFT JOIN product_history version ON version.variant_id = line.variant_id AND local_order_date >= valid_from
)
SELECT CASE grouping(month_start, macro_category, micro_category)
            WHEN 0 THEN 'micro' WHEN 1 THEN 'macro' WHEN 3 THEN 'month' ELSE 'total' END AS level,
       month_start, macro_category, micro_category, count(*) AS line_count,
       cast(coalesce(sum(net_quantity), 0) AS BIGINT) AS net_units,
       cast(coalesce(sum(net_sales), 0) AS DECIMAL(38, 2)) AS net_sales, count(cost) AS costed_lines,
       cast(coalesce(sum(cost), 0) AS DECIMAL(38, 2)) AS total_cost,
       cast(coalesce(sum(net_sales - cast(cost AS DECIMAL(38, 2))), 0) AS DECIMAL(38, 2)) AS gross_margin
FROM costed
GROUP BY ROLLUP (month_start, macro_category, micro_category)

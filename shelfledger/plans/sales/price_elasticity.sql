-- builds on: net_order_lines, product_history
WITH weekly AS (
    SELECT variant_id, ln(max(sku_price)) AS x, ln(sum(sales_quantity)) AS y
    FROM net_order_lines
    WHERE sku_price > 0 AND sales_quantity > 0 AND local_order_date BETWEEN DATE '2020-09-14' AND DATE '2020-12-20'
    GROUP BY variant_id, date_trunc('week', local_order_date)
), centred AS (
    SELECT variant_id, x - avg(x) OVER variant AS dx, y - avg(y) OVER variant AS dy
    FROM weekly
    WINDOW variant AS (PARTITION BY variant_id)
    QUALIFY min(x) OVER variant < max(x) OVER variant
)
SELECT macro_category, count(DISTINCT variant_id) AS variant_count, count(*) AS observations,
       sum(dx * dy) / sum(dx * dx) AS elasticity
FROM centred LEFT JOIN (SELECT * FROM product_history WHERE is_current) USING (variant_id)
GROUP BY ALL

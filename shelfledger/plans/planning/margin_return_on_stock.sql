-- builds on: daily_inventory, net_order_lines, product_history
WITH held AS (
    SELECT stock.variant_id, count(DISTINCT date) AS days_held, sum(inventory_quantity * unit_cost) AS value_days
    FROM daily_inventory stock
    ASOF JOIN product_history version ON version.variant_id = stock.variant_id AND date >= valid_from
    WHERE inventory_quantity > 0 AND unit_cost > 0
    GROUP BY ALL
), earned AS (
    SELECT line.variant_id, sum(net_sales - cast(trunc(unit_cost * net_quantity, 2) AS DECIMAL(38, 2))) AS margin
    FROM net_order_lines line
    ASOF JOIN product_history version ON version.variant_id = line.variant_id AND local_order_date >= valid_from
    WHERE unit_cost > 0
    GROUP BY ALL
)
SELECT variant_id, days_held, value_days / days_held AS average_stock_value, coalesce(margin, 0) AS gross_margin,
       gross_margin / value_days * 365 AS yearly_return
FROM held LEFT JOIN earned USING (variant_id)

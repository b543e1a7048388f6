-- builds on: multiplied_lines, line_discount_totals
WITH amounts AS (
    SELECT line.*, cast(coalesce(discount_total, 0) AS DECIMAL(38, 2)) AS discounts,
           cast(trunc(sku_price * sales_quantity, 2) AS DECIMAL(38, 2)) AS gross_sales,
           cast(if(sales_quantity = refund_quantity, 0, trunc(unit_cost * (sales_quantity - refund_quantity), 2))
                AS DECIMAL(38, 2)) AS total_cost
    FROM multiplied_lines line LEFT JOIN line_discount_totals USING (order_id, line_position)
)
SELECT order_id, line_id, cast(row_number() OVER (PARTITION BY line_id) AS INT) AS copy_number, product_id, vendor,
       fulfillment_status, product_exists, gross_sales, discounts, cast(refunds AS DECIMAL(38, 2)) AS refunds,
       gross_sales - discounts - refunds AS net_sales, total_cost,
       gross_sales - discounts - refunds - total_cost AS gross_margin
FROM amounts

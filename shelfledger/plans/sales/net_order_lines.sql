-- builds on: sold_lines, line_discount_totals
WITH returned AS (
    SELECT line_item_id AS line_id, sum(quantity) AS units, sum(subtotal) AS money
    FROM (SELECT DISTINCT ON (id) * FROM refund_line_items)
    GROUP BY ALL
), amounts AS (
    SELECT line.*, cast(coalesce(quantity, 0) AS BIGINT) AS sales_quantity,
           cast(coalesce(units, 0) AS BIGINT) AS refund_quantity,
           cast(trunc(sku_price * cast(coalesce(quantity, 0) AS BIGINT), 2) AS DECIMAL(38, 2)) AS gross_sales,
           cast(coalesce(discount_total, 0) AS DECIMAL(38, 2)) AS discounts,
           cast(coalesce(money, 0) AS DECIMAL(38, 2)) AS refunds
    FROM sold_lines line
    LEFT JOIN returned USING (line_id)
    LEFT JOIN line_discount_totals USING (order_id, line_position)
)
SELECT line_id, order_id, customer_name, sales_location_id, local_order_timestamp, local_order_date, variant_id,
       sku_price, sales_quantity, refund_quantity, sales_quantity - refund_quantity AS net_quantity,
       gross_sales, discounts, refunds, gross_sales - discounts - refunds AS net_sales
FROM amounts

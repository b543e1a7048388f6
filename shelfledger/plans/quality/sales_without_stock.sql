-- builds on: net_order_lines, daily_inventory
WITH sold AS (
    SELECT local_order_date AS date, sales_location_id AS location_id, variant_id, count(*) AS line_count,
           cast(sum(sales_quantity) AS BIGINT) AS units
    FROM net_order_lines
    WHERE sales_location_id IS NOT NULL
    GROUP BY ALL
)
SELECT sold.*,
       CASE WHEN shop.name IS NULL THEN 'unknown_location'
            WHEN shop.name IN ('MIA-027 Warehouse Receiving', 'GVA-Training') THEN 'excluded_location'
            WHEN variant.id IS NULL THEN 'unknown_variant' ELSE 'no_stock_record' END AS reason
FROM sold
ANTI JOIN daily_inventory USING (date, location_id, variant_id)
LEFT JOIN locations shop ON shop.id = sold.location_id
LEFT JOIN product_variants variant ON variant.id = sold.variant_id

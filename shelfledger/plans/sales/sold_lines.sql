WITH timed AS (
    SELECT id AS order_id, location_id, customer__first_name || ' ' || customer__last_name AS customer_name,
           try_cast(created_at[:19] AS TIMESTAMP) AS sold_at
    FROM shop_orders
    WHERE cancelled_at IS NULL AND regexp_matches(created_at, '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
), house_accounts(customer_name, shop_id) AS (
    VALUES ('DP 014', 7100000014), ('DP Sales 014', 7100000014), ('DP Sales 017', 7100000017),
           ('DP Sales 01', 7100000001)
)
SELECT line.id AS line_id, order_id, line._sdc_level_0_id AS line_position, customer_name,
       coalesce(shop_id, location_id) AS sales_location_id, sold_at,
       sold_at - INTERVAL 4 HOUR AS local_order_timestamp, cast(sold_at - INTERVAL 4 HOUR AS DATE) AS local_order_date,
       variant_id, product_id, title, vendor, fulfillment_status, product_exists, quantity,
       CASE WHEN regexp_full_match(price_set__shop_money__amount, '-?[0-9]{1,8}(\.[0-9]{1,4})?')
            THEN try_cast(price_set__shop_money__amount AS DECIMAL(12, 4))
       END AS sku_price
FROM order_line_items line
JOIN timed ON order_id = line._sdc_source_key_id
LEFT JOIN house_accounts USING (customer_name)
WHERE variant_id IS NOT NULL AND sold_at >= TIMESTAMP '2020-09-09 04:00:00'

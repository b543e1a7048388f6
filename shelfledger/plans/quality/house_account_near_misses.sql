WITH house_accounts(house_account, shop_id) AS (
    VALUES ('DP 014', 7100000014), ('DP Sales 014', 7100000014), ('DP Sales 017', 7100000017),
           ('DP Sales 01', 7100000001)
), named AS (
    SELECT customer__first_name || ' ' || customer__last_name AS customer_name, location_id
    FROM shop_orders
    WHERE cancelled_at IS NULL
)
SELECT customer_name, house_account, shop_id, count(*) AS order_count,
       count(*) FILTER (location_id IS NULL) AS unlocated_orders,
       count(*) FILTER (location_id <> shop_id) AS misplaced_orders
FROM named
JOIN house_accounts ON lower(house_account) = trim(regexp_replace(lower(customer_name), '[ \t\r\n]+', ' ', 'g'), ' ')
WHERE customer_name <> house_account
GROUP BY ALL

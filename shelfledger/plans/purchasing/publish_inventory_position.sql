-- builds on: deliveries, daily_inventory
WITH order_days AS (
    SELECT day, placed.location_id, placed.variant_id, due_date, quantity - coalesce(sum(units), 0) AS open_units
    FROM placed_orders placed
    JOIN (SELECT date + 2 AS day FROM calendar_dates WHERE day >= DATE '2020-09-09')
      ON day >= cast(ordered_at - INTERVAL 4 HOUR AS DATE)
    LEFT JOIN deliveries ON order_id = id AND cast(received_at - INTERVAL 4 HOUR AS DATE) <= day
    WHERE cancelled_at IS NULL OR day < cast(cancelled_at - INTERVAL 4 HOUR AS DATE)
    GROUP BY 1, 2, 3, 4, id, quantity
), ordered AS (
    SELECT day AS date, location_id, variant_id, sum(open_units) AS awaited,
           sum(open_units) FILTER (due_date < day) AS late
    FROM order_days
    WHERE open_units > 0 AND location_id IS NOT NULL AND variant_id IS NOT NULL
    GROUP BY ALL
)
SELECT date, location_id, variant_id, inventory_quantity AS on_hand, cast(coalesce(awaited, 0) AS BIGINT) AS on_order,
       cast(coalesce(late, 0) AS BIGINT) AS overdue_units,
       if(on_hand < 0, 0, on_hand) + on_order AS inventory_position
FROM daily_inventory FULL JOIN ordered USING (date, location_id, variant_id)

-- builds on: deliveries, reorder_suggestions
WITH progress AS (
    SELECT supplier_id, placed.location_id, placed.variant_id,
           if(cancelled_at <= TIMESTAMP '2020-12-21 03:00:00', 0, greatest(quantity - coalesce(sum(units), 0), 0))
               AS missing,
           coalesce(due_date, cast(ordered_at AS DATE)) < DATE '2020-12-06' AS is_abandoned,
           (epoch_us(min(received_at)) - epoch_us(ordered_at)) / 86400e6 AS lead_days
    FROM placed_orders placed
    LEFT JOIN deliveries ON order_id = id AND received_at <= TIMESTAMP '2020-12-21 03:00:00'
    WHERE ordered_at <= TIMESTAMP '2020-12-21 03:00:00'
    GROUP BY id, supplier_id, placed.location_id, placed.variant_id, quantity, due_date, ordered_at, cancelled_at
), usual AS (
    SELECT variant_id, supplier_id FROM progress WHERE supplier_id IS NOT NULL
    GROUP BY variant_id, supplier_id
    QUALIFY row_number() OVER (PARTITION BY variant_id ORDER BY count(*) DESC, supplier_id) = 1
), lead_times AS (
    SELECT supplier_id, cast(ceil(round(avg(lead_days), 6)) AS BIGINT) AS measured_days FROM progress GROUP BY ALL
), undelivered AS (
    SELECT location_id, variant_id, sum(missing) FILTER (NOT is_abandoned) AS expected,
           sum(missing) FILTER (is_abandoned) AS given_up
    FROM progress GROUP BY ALL
)
SELECT location_id, variant_id, supplier_id, coalesce(measured_days, 3) AS delivery_days, on_hand,
       cast(coalesce(expected, 0) AS BIGINT) AS on_order, cast(coalesce(given_up, 0) AS BIGINT) AS abandoned_units,
       cast(ceil(round((7 + delivery_days) * mean_demand + 1.65 * demand_stddev * sqrt(7 + delivery_days), 6))
           AS BIGINT) AS target_level,
       greatest(target_level - on_hand - on_order, 0) AS order_quantity
FROM (SELECT location_id, variant_id, on_hand, mean_demand, demand_stddev FROM reorder_suggestions)
LEFT JOIN undelivered USING (location_id, variant_id)
LEFT JOIN usual USING (variant_id)
LEFT JOIN lead_times USING (supplier_id)

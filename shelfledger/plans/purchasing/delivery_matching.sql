-- builds on: deliveries, stock_movements
WITH rises AS (
    SELECT location_id, id AS variant_id, read_at, coalesce(quantity_change, quantity) AS size
    FROM stock_movements JOIN product_variants USING (inventory_item_id)
    WHERE size > 0
), assigned AS (
    SELECT rise.*, receipt_id
    FROM rises rise
    LEFT JOIN deliveries booked
      ON booked.location_id = rise.location_id AND booked.variant_id = rise.variant_id
     AND received_at BETWEEN read_at - INTERVAL 24 HOUR AND read_at + INTERVAL 24 HOUR
    QUALIFY row_number() OVER (PARTITION BY rise.location_id, rise.variant_id, read_at
                               ORDER BY abs(epoch_us(received_at) - epoch_us(read_at)), receipt_id) = 1
)
SELECT booked.location_id, booked.variant_id, received_at AS event_at, receipt_id, units AS units_booked,
       cast(coalesce(sum(size), 0) AS BIGINT) AS units_shelved,
       CASE units_shelved WHEN 0 THEN 'not_shelved' WHEN units THEN 'matched' ELSE 'differs' END AS status
FROM deliveries booked LEFT JOIN assigned USING (receipt_id)
WHERE booked.location_id IS NOT NULL AND booked.variant_id IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
UNION ALL
SELECT location_id, variant_id, read_at, NULL, 0, size, 'unbooked' FROM assigned WHERE receipt_id IS NULL

-- builds on: placed_orders
SELECT DISTINCT receipt.id AS receipt_id, placed.id AS order_id, location_id, variant_id, received_at,
       cast(receipt.quantity AS BIGINT) AS units
FROM goods_receipts receipt JOIN placed_orders placed ON placed.id = purchase_order_id
WHERE receipt.quantity > 0 AND received_at >= ordered_at

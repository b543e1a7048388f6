SELECT * FROM purchase_orders WHERE quantity > 0 AND ordered_at IS NOT NULL

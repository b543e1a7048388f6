-- builds on: sold_lines
SELECT DISTINCT order_id, variant_id FROM sold_lines WHERE quantity > 0

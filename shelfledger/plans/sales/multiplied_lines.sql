-- builds on: sold_lines, product_daily_snapshot
SELECT line.* EXCLUDE (product_id, title, quantity),
       coalesce(listing.product_id, line.product_id) AS product_id, coalesce(product_name, title) AS product_title,
       target_selection, macro_category, micro_category, unit_cost,
       cast(line.quantity AS BIGINT) AS sales_quantity, cast(coalesce(refund.quantity, 0) AS BIGINT) AS refund_quantity,
       coalesce(refund.subtotal, 0) AS refunds
FROM sold_lines line
LEFT JOIN product_daily_snapshot listing
  ON listing.variant_id = line.variant_id AND listing.date = cast(sold_at AS DATE)
LEFT JOIN refund_line_items refund ON refund.line_item_id = line.line_id

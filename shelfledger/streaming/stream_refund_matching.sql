SELECT DISTINCT refund.id AS refund_id, refund.line_item_id AS line_id,
       cast(refund.quantity AS BIGINT) AS refund_quantity,
       line._sdc_source_key_id AS order_id, line.variant_id, cast(line.quantity AS BIGINT) AS line_quantity,
       CASE WHEN line.id IS NULL THEN 'unmatched' WHEN refund.quantity > line.quantity THEN 'over_refund'
            ELSE 'matched' END AS status
FROM refund_line_items refund
LEFT JOIN order_line_items line
  ON line.id = refund.line_item_id
 AND abs(epoch_us(refund._sdc_batched_at) - epoch_us(line._sdc_batched_at)) <= epoch_us(INTERVAL 720 HOUR)

WITH totals AS (
    SELECT _sdc_source_key_id, _sdc_level_0_id, count(*) AS allocation_count,
           sum(amount_set__shop_money__amount) AS discount_total
    FROM discount_allocations
    GROUP BY ALL
), line_ids AS (
    SELECT _sdc_source_key_id, _sdc_level_0_id, min(id) AS line_id FROM order_line_items GROUP BY ALL
)
SELECT _sdc_source_key_id AS order_id, _sdc_level_0_id AS line_position, line_id, allocation_count, discount_total
FROM totals LEFT JOIN line_ids USING (_sdc_source_key_id, _sdc_level_0_id)

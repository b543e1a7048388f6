WITH verdicts(rules) AS (
    SELECT MAP {
        'stock_bad_time': try_cast(regexp_extract(
            updated_at, '^(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d)[+-]\d\d', 1) AS TIMESTAMP) IS NULL,
        'stock_null_quantity': available IS NULL,
        'stock_negative_quantity': available < 0,
        'stock_unknown_item': inventory_item_id NOT IN (SELECT inventory_item_id FROM product_variants),
        'stock_unknown_location': location_id NOT IN (SELECT id FROM locations),
        'stock_repeated_row': row_number() OVER (
            PARTITION BY inventory_item_id, location_id, available, updated_at, current_indicator, _sdc_batched_at) > 1
    } FROM inventory_levels
    UNION ALL
    SELECT MAP {
        'order_bad_time': try_cast(regexp_extract(
            created_at, '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AS TIMESTAMP) IS NULL,
        'order_unknown_location': location_id IS NOT NULL AND location_id NOT IN (SELECT id FROM locations),
        'order_without_lines': id NOT IN (SELECT _sdc_source_key_id FROM order_line_items)
    } FROM shop_orders
    UNION ALL
    SELECT MAP {
        'line_unknown_order': _sdc_source_key_id NOT IN (SELECT id FROM shop_orders),
        'line_unknown_variant': variant_id IS NOT NULL AND variant_id NOT IN (SELECT id FROM product_variants),
        'line_bad_price': regexp_full_match(price_set__shop_money__amount, '-?[0-9]{1,8}(\.[0-9]{1,4})?') IS NOT TRUE
    } FROM order_line_items
    UNION ALL
    SELECT MAP {'refund_unknown_line': line_item_id NOT IN (SELECT id FROM order_line_items)} FROM refund_line_items
    UNION ALL
    SELECT MAP {'variant_unknown_product': _sdc_source_key_id NOT IN (SELECT id FROM products)} FROM product_variants
    UNION ALL
    SELECT MAP {'load_placeholder': coalesce(variant_id, 1) = 1} FROM product_loads
    UNION ALL
    SELECT MAP {'location_shared_name': count(name) OVER (PARTITION BY name) > 1} FROM locations
), rule_names(rule) AS (
    SELECT unnest([
        'stock_bad_time', 'stock_null_quantity', 'stock_negative_quantity', 'stock_unknown_item',
        'stock_unknown_location', 'stock_repeated_row', 'order_bad_time', 'order_unknown_location',
        'order_without_lines', 'line_unknown_order', 'line_unknown_variant', 'line_bad_price', 'refund_unknown_line',
        'variant_unknown_product', 'load_placeholder', 'location_shared_name'
    ])
), checks AS (
    SELECT unnest(map_keys(rules)) AS rule, coalesce(unnest(map_values(rules)), false) AS failed FROM verdicts
)
SELECT rule, count(failed) AS checked_rows, count(*) FILTER (failed) AS failed_rows
FROM rule_names LEFT JOIN checks USING (rule)
GROUP BY rule

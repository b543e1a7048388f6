SELECT log.updated_at,
       CASE WHEN regexp_matches(log.updated_at, '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d[+-]\d\d')
            THEN try_cast(log.updated_at[:19] AS TIMESTAMP) + to_hours(try_cast(log.updated_at[20:22] AS INT))
       END AS local_timestamp,
       shop.name AS location_code, log.location_id, variant.id AS variant_id,
       product.product_type, product.title AS product_title,
       cast(log.available AS BIGINT) AS inventory_quantity, log.current_indicator AS current_inventory_indicator
FROM inventory_levels log
LEFT JOIN locations shop ON shop.id = log.location_id
LEFT JOIN product_variants variant USING (inventory_item_id)
LEFT JOIN products product ON product.id = variant._sdc_source_key_id
WHERE shop.name <> 'MIA-003' OR variant.id <> 52000000000037 OR log.updated_at <> '2020-11-15T10:20:45-05:00'

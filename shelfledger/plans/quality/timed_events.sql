WITH events(source, time_text, arrived_at) AS (
    SELECT 'inventory_levels', updated_at, _sdc_batched_at FROM inventory_levels
    UNION ALL
    SELECT 'shop_orders', created_at, _sdc_batched_at FROM shop_orders
)
SELECT *, make_timestamp(epoch_us(try_cast(time_text AS TIMESTAMPTZ))) AS instant
FROM events
WHERE regexp_full_match(time_text,
      '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))')
  AND instant IS NOT NULL

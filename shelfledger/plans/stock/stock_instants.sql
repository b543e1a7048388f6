SELECT *,
       CASE WHEN regexp_full_match(
                updated_at,
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))')
            THEN make_timestamp(epoch_us(try_cast(updated_at AS TIMESTAMPTZ)))
       END AS read_at
FROM inventory_levels

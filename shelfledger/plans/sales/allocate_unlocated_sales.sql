-- builds on: net_order_lines
WITH weekly AS (
    SELECT cast(date_trunc('week', local_order_date) AS DATE) AS week_start, variant_id,
           sales_location_id AS location_id, sum(sales_quantity) AS units
    FROM net_order_lines
    WHERE sales_quantity > 0
    GROUP BY ALL
), unlocated AS (
    SELECT week_start, variant_id, units AS to_spread FROM weekly WHERE location_id IS NULL
), takers AS (
    SELECT *, sum(units) OVER (PARTITION BY week_start, variant_id) AS all_units
    FROM weekly
    WHERE location_id IS NOT NULL
), shares AS (
    SELECT *, to_spread * units // all_units AS share, to_spread * units % all_units AS remainder
    FROM unlocated LEFT JOIN takers USING (week_start, variant_id)
), topped_up AS (
    SELECT *,
           row_number() OVER (PARTITION BY week_start, variant_id ORDER BY remainder DESC, location_id)
               <= to_spread - sum(share) OVER (PARTITION BY week_start, variant_id) AS gets_leftover
    FROM shares
)
SELECT week_start, variant_id, location_id, cast(coalesce(units, 0) AS BIGINT) AS located_units,
       cast(coalesce(share + if(gets_leftover, 1, 0), to_spread) AS BIGINT) AS allocated_units
FROM topped_up
WHERE allocated_units > 0

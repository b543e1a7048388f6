-- builds on: net_order_lines, stock_movements
WITH moved AS (
    SELECT cast(date_trunc('week', read_at) AS DATE) AS week_start, location_id, id AS variant_id,
           sum(quantity_change) FILTER (quantity_change > 0) AS added,
           -sum(quantity_change) FILTER (quantity_change < 0) AS removed
    FROM stock_movements JOIN product_variants USING (inventory_item_id)
    GROUP BY ALL
), sold AS (
    SELECT cast(date_trunc('week', local_order_timestamp + INTERVAL 4 HOUR) AS DATE) AS week_start,
           sales_location_id AS location_id, variant_id, sum(sales_quantity) AS units
    FROM net_order_lines
    WHERE sales_location_id IS NOT NULL
    GROUP BY ALL
)
SELECT week_start, location_id, variant_id, cast(coalesce(added, 0) AS BIGINT) AS units_added,
       cast(coalesce(removed, 0) AS BIGINT) AS units_removed, cast(coalesce(units, 0) AS BIGINT) AS units_sold,
       units_removed - units_sold AS unexplained_units
FROM moved FULL JOIN sold USING (week_start, location_id, variant_id)
WHERE week_start >= DATE '2020-09-14'

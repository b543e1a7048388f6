-- builds on: net_order_lines
WITH weekly AS (
    SELECT cast(date_trunc('week', local_order_date) AS DATE) AS week_start, sales_location_id AS location_id,
           variant_id, cast(sum(net_quantity) AS BIGINT) AS net_units
    FROM net_order_lines
    WHERE sales_location_id IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT week_start, location_id,
           cast(row_number() OVER (PARTITION BY week_start, location_id ORDER BY net_units DESC, variant_id) AS INT)
               AS sales_rank,
           variant_id, net_units, net_units / sum(net_units) OVER (PARTITION BY week_start, location_id) AS unit_share
    FROM weekly
    WHERE net_units > 0
)
SELECT ranked.*, earlier.sales_rank AS previous_rank
FROM ranked
LEFT JOIN ranked earlier
  ON earlier.week_start = ranked.week_start - 7 AND earlier.location_id = ranked.location_id
 AND earlier.variant_id = ranked.variant_id
WHERE ranked.sales_rank <= 10

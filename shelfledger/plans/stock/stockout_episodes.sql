-- builds on: daily_inventory
WITH out_days AS (
    SELECT location_id, variant_id, date,
           date - cast(row_number() OVER (PARTITION BY location_id, variant_id ORDER BY date) AS INT) AS run
    FROM daily_inventory
    WHERE inventory_quantity <= 0
), runs AS (
    SELECT location_id, variant_id, min(date) AS start_date, max(date) AS end_date, count(*) AS days_out
    FROM out_days
    GROUP BY location_id, variant_id, run
)
SELECT runs.*, next_day.inventory_quantity AS next_quantity,
       end_date = (SELECT max(date) FROM daily_inventory) AS ongoing
FROM runs
LEFT JOIN daily_inventory next_day
  ON next_day.location_id = runs.location_id AND next_day.variant_id = runs.variant_id
 AND next_day.date = runs.end_date + 1

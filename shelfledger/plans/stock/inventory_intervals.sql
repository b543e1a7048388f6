-- builds on: inventory_updates
WITH followed AS (
    SELECT *,
           if(local_timestamp IS NULL, NULL, lead(local_timestamp) OVER history) AS replaced_at,
           if(local_timestamp IS NULL, NULL,
              TIMESTAMP '2020-12-21 03:00:00' + to_hours(try_cast(updated_at[20:22] AS INT))) AS run_time
    FROM inventory_updates
    WINDOW history AS (
        PARTITION BY location_code, variant_id
        ORDER BY local_timestamp NULLS FIRST, inventory_quantity NULLS FIRST, location_id,
                 current_inventory_indicator NULLS FIRST, updated_at
    )
)
SELECT location_code, location_id, variant_id, product_type, product_title, inventory_quantity,
       local_timestamp AS start_timestamp, coalesce(replaced_at, run_time) AS end_timestamp,
       cast(local_timestamp AS DATE) AS start_date,
       coalesce(cast(replaced_at AS DATE) - 1, cast(run_time AS DATE)) AS end_date,
       current_inventory_indicator
FROM followed

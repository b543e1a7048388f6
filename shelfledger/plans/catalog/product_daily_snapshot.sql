WITH last_loads AS (
    SELECT * FROM product_loads
    QUALIFY load_date = max(load_date) OVER (PARTITION BY cast(load_date AS DATE))
)
SELECT cast(load_date AS DATE) AS date, load_date - INTERVAL 4 HOUR AS load_timestamp, variant_id, product_id,
       product_name, nullif(macro_category, '0') AS macro_category, nullif(micro_category, '0') AS micro_category,
       lower(target_selection) AS target_selection, supplier_status, unit_cost
FROM last_loads
WHERE variant_id <> 1

-- builds on: product_daily_snapshot
WITH listed AS (
    SELECT *, to_json([cast(unit_cost AS VARCHAR), product_name, macro_category, micro_category,
                       target_selection, supplier_status]) AS attributes
    FROM product_daily_snapshot
    QUALIFY row_number() OVER (
        PARTITION BY variant_id, date
        ORDER BY unit_cost DESC NULLS LAST, product_name DESC NULLS LAST, macro_category DESC NULLS LAST,
                 micro_category DESC NULLS LAST, target_selection DESC NULLS LAST, supplier_status DESC NULLS LAST
    ) = 1
), changes AS (
    SELECT * FROM listed
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY variant_id ORDER BY date)
)
SELECT variant_id, cast(row_number() OVER variant AS INT) AS version, date AS valid_from,
       lead(date) OVER variant - 1 AS valid_to, lead(date) OVER variant IS NULL AS is_current,
       product_name, macro_category, micro_category, target_selection, supplier_status, unit_cost
FROM changes
WINDOW variant AS (PARTITION BY variant_id ORDER BY date)

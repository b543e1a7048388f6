-- builds on: daily_inventory, product_history
WITH days AS (
    SELECT stock.*, lower(trim(supplier_status, ' ')) AS status,
           max(inventory_quantity) OVER (PARTITION BY date, msa, stock.variant_id) AS best_in_area
    FROM daily_inventory stock
    ASOF LEFT JOIN product_history version ON version.variant_id = stock.variant_id AND date >= valid_from
)
SELECT cast(date_trunc('week', date) AS DATE) AS week_start, msa,
       CASE WHEN status IN ('backordered', 'discontinued') THEN status WHEN best_in_area <= 0 THEN 'area_wide'
            ELSE 'local' END AS cause,
       count(*) AS out_days, count(DISTINCT variant_id) AS variant_count
FROM days
WHERE inventory_quantity <= 0
GROUP BY ALL

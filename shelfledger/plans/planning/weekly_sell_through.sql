-- builds on: location_sku_daily
WITH days AS (
    SELECT *, cast(date_trunc('week', date) AS DATE) AS week_start,
           date = max(date) OVER (PARTITION BY location_id, variant_id, date_trunc('week', date)) AS closes_week
    FROM location_sku_daily
    WHERE inventory_quantity IS NOT NULL
)
SELECT week_start, msa, variant_id, count(DISTINCT location_id) AS location_count,
       cast(sum(sales_quantity) AS BIGINT) AS units_sold,
       cast(sum(if(closes_week, greatest(inventory_quantity, 0), 0)) AS BIGINT) AS closing_units,
       units_sold / nullif(units_sold + closing_units, 0) AS sell_through,
       count(*) FILTER (inventory_quantity > 0) / count(*) AS in_stock_rate
FROM days
GROUP BY week_start, msa, variant_id

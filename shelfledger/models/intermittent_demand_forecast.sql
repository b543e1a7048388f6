-- builds on: net_order_lines
WITH days AS (
    SELECT sales_location_id AS location_id, variant_id, local_order_date AS date,
           cast(sum(sales_quantity) AS DOUBLE) AS size
    FROM net_order_lines
    WHERE sales_location_id IS NOT NULL AND sales_quantity > 0
    GROUP BY ALL
), spaced AS (
    SELECT *, cast(date - lag(date) OVER (PARTITION BY location_id, variant_id ORDER BY date) AS DOUBLE) AS gap
    FROM days
), shelves AS (
    SELECT location_id, variant_id, count(*) AS demand_days, max(date) AS last_demand_date,
           list(size ORDER BY date) AS sizes, list(gap ORDER BY date) FILTER (gap IS NOT NULL) AS gaps
    FROM spaced
    GROUP BY ALL
    HAVING count(*) >= 2
), smoothed AS (
    SELECT * EXCLUDE (sizes, gaps),
           list_reduce(sizes, lambda level, value: 0.9 * level + 0.1 * value) AS smoothed_size,
           list_reduce(gaps, lambda level, value: 0.9 * level + 0.1 * value) AS smoothed_gap
    FROM shelves
)
SELECT *, smoothed_size / smoothed_gap AS daily_forecast FROM smoothed

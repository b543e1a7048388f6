-- builds on: stock_movements
WITH increases AS (
    SELECT *, read_at < lag(read_at) OVER (PARTITION BY location_id ORDER BY read_at) + INTERVAL 15 MINUTE AS continues
    FROM stock_movements
    WHERE movement = 'increase'
), bursts AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY location_id ORDER BY read_at) AS burst
    FROM increases
)
SELECT location_id, min(read_at) AS started_at, max(read_at) AS ended_at,
       count(DISTINCT inventory_item_id) AS item_count, cast(sum(quantity_change) AS BIGINT) AS units_added
FROM bursts
GROUP BY location_id, burst
HAVING item_count >= 2

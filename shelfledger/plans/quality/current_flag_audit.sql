-- builds on: stock_instants
WITH marks AS (
    SELECT location_id, inventory_item_id, max(read_at) AS latest_at,
           max(read_at) FILTER (current_indicator) AS flagged_at,
           count(DISTINCT read_at) FILTER (current_indicator) AS flagged_instants
    FROM stock_instants
    WHERE read_at IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE flagged_instants WHEN 0 THEN 'missing' WHEN 1 THEN 'stale' ELSE 'several' END AS problem
FROM marks
WHERE flagged_instants <> 1 OR flagged_at < latest_at

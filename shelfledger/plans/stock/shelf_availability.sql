-- builds on: stock_movements
WITH days AS (
    SELECT began, least(began + INTERVAL 1 DAY, TIMESTAMP '2020-12-21 03:00:00') AS ended
    FROM generate_series(TIMESTAMP '2020-09-09', TIMESTAMP '2020-12-21', INTERVAL 1 DAY) series(began)
), spans AS (
    SELECT location_id, cast(began AS DATE) AS date, inventory_item_id, quantity,
           date_diff('second', greatest(read_at, began), least(next_read_at, ended)) AS seconds
    FROM stock_movements
    JOIN days ON read_at < ended AND coalesce(next_read_at, TIMESTAMP '9999-01-01') > began
), totals AS (
    SELECT location_id, date, count(DISTINCT inventory_item_id) AS item_count,
           cast(sum(seconds) AS BIGINT) AS tracked_seconds,
           cast(sum(if(quantity <= 0, seconds, 0)) AS BIGINT) AS out_seconds
    FROM spans
    GROUP BY ALL
)
SELECT *, (tracked_seconds - out_seconds) / tracked_seconds AS availability FROM totals

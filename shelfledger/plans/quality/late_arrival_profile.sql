-- builds on: timed_events
WITH delays AS (
    SELECT source, cast(arrived_at AS DATE) AS arrival_date,
           cast(floor((epoch_us(arrived_at) - epoch_us(instant)) / 1000000) AS BIGINT) AS delay
    FROM timed_events
), ranked AS (
    SELECT *, 100 * count(*) OVER (PARTITION BY source, arrival_date ORDER BY delay)
              >= 99 * count(*) OVER (PARTITION BY source, arrival_date) AS covers_enough
    FROM delays
)
SELECT source, arrival_date, count(*) AS row_count, count(*) FILTER (delay > 3600) AS over_hour,
       count(*) FILTER (delay > 86400) AS over_day, min(delay) FILTER (covers_enough) AS p99_delay,
       max(delay) AS max_delay
FROM ranked
GROUP BY ALL

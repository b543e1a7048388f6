-- builds on: timed_events
WITH dated AS (
    SELECT source,
           cast(try_cast(time_text[:19] AS TIMESTAMP)
                + to_hours(if(source = 'shop_orders', -4, try_cast(time_text[20:22] AS INT))) AS DATE) AS job_date,
           cast(instant AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York' AS DATE) AS true_date
    FROM timed_events
)
SELECT source, job_date, count(*) AS row_count, count(*) FILTER (job_date < true_date) AS dated_early,
       count(*) FILTER (job_date > true_date) AS dated_late
FROM dated
WHERE job_date IS NOT NULL
GROUP BY ALL

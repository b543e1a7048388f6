-- builds on: report_dates
WITH loads AS (
    SELECT cast(load_date AS DATE) AS date, load_date, nullif(variant_id, 1) AS variant_id,
           load_date = max(load_date) OVER (PARTITION BY cast(load_date AS DATE)) AS is_last,
           count(*) OVER (PARTITION BY load_date, variant_id) > 1 AS is_repeated
    FROM product_loads
)
SELECT date, count(DISTINCT load_date) AS load_count, max(load_date) AS last_load,
       count(DISTINCT variant_id) AS variants_seen, count(DISTINCT variant_id) FILTER (is_last) AS variants_kept,
       variants_seen - variants_kept AS variants_lost,
       count(DISTINCT variant_id) FILTER (is_last AND is_repeated) AS variants_repeated
FROM report_dates LEFT JOIN loads USING (date)
GROUP BY date

-- builds on: net_order_lines
WITH weekly AS (
    SELECT variant_id, (local_order_date - DATE '2020-09-14') // 7 AS week, sum(gross_sales) AS revenue,
           sum(sales_quantity) AS units
    FROM net_order_lines
    WHERE local_order_date BETWEEN DATE '2020-09-14' AND DATE '2020-12-20'
    GROUP BY ALL
), all_weeks AS (
    SELECT variant_id, unnest(range(14)) AS week FROM (SELECT DISTINCT variant_id FROM weekly)
), variants AS (
    SELECT variant_id, sum(revenue) AS revenue, cast(sum(units) AS BIGINT) AS units,
           stddev_pop(coalesce(units, 0)) / avg(coalesce(units, 0)) AS variation
    FROM all_weeks LEFT JOIN weekly USING (variant_id, week)
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER best_first AS revenue_rank,
           (sum(revenue) OVER best_first - revenue) / sum(revenue) OVER () AS share_before
    FROM variants
    WHERE revenue > 0 AND units > 0
    WINDOW best_first AS (ORDER BY revenue DESC, variant_id)
)
SELECT variant_id, revenue, units, revenue_rank, share_before,
       CASE WHEN share_before < 0.8 THEN 'A' WHEN share_before < 0.95 THEN 'B' ELSE 'C' END AS abc, variation,
       CASE WHEN round(variation, 6) <= 0.5 THEN 'X' WHEN round(variation, 6) <= 1 THEN 'Y' ELSE 'Z' END AS xyz
FROM ranked

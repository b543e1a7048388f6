-- builds on: deliveries, product_daily_snapshot
WITH costs AS (
    SELECT date, variant_id, max(unit_cost) AS listed FROM product_daily_snapshot WHERE unit_cost > 0 GROUP BY ALL
), bought AS (
    SELECT supplier_id, cast(date_trunc('month', received_at - INTERVAL 4 HOUR) AS DATE) AS month, units,
           unit_cost AS agreed, listed, if(unit_cost > 0 AND listed IS NOT NULL, units, 0) AS compared
    FROM deliveries JOIN placed_orders placed ON id = order_id
    LEFT JOIN costs ON costs.variant_id = placed.variant_id AND date = cast(ordered_at AS DATE)
)
SELECT supplier_id, month, cast(sum(units) AS BIGINT) AS received_units,
       cast(sum(compared) AS BIGINT) AS compared_units,
       cast(sum(if(agreed > listed, compared, 0)) AS BIGINT) AS dearer_units,
       cast(sum(if(agreed < listed, compared, 0)) AS BIGINT) AS cheaper_units,
       coalesce(sum(compared * agreed), 0) AS agreed_cost, coalesce(sum(compared * listed), 0) AS listed_cost,
       agreed_cost - listed_cost AS variance, variance / nullif(listed_cost, 0) AS variance_share
FROM bought
GROUP BY supplier_id, month

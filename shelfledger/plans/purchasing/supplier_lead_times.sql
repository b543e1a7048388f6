-- builds on: deliveries
WITH outcomes AS (
    SELECT supplier_id, quantity, due_date < DATE '2020-12-21' AS was_due, coalesce(sum(units), 0) AS delivered,
           (epoch_us(min(received_at)) - epoch_us(ordered_at)) / 86400e6 AS lead_days
    FROM placed_orders LEFT JOIN deliveries ON order_id = id
    GROUP BY id, supplier_id, quantity, due_date, ordered_at
)
SELECT supplier_id, name AS supplier_name, count(*) AS order_count, count(lead_days) AS received_orders,
       avg(lead_days) AS mean_lead_days, stddev_samp(lead_days) AS stddev_lead_days,
       quantile_disc(lead_days, 0.5) AS median_lead_days, quantile_disc(lead_days, 0.9) AS p90_lead_days,
       cast(sum(if(was_due, quantity, 0)) AS BIGINT) AS units_due,
       cast(sum(if(was_due, least(quantity, delivered), 0)) AS BIGINT) AS units_filled,
       units_filled / nullif(units_due, 0) AS fill_rate
FROM outcomes LEFT JOIN shop_suppliers ON id = supplier_id
GROUP BY supplier_id, name

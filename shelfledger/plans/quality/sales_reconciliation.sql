-- builds on: net_order_lines, sales_fact, inventory_sales_master
WITH units(date, ordered, in_fact, kept, published) AS (
    SELECT local_order_date, sales_quantity, 0, 0, 0 FROM net_order_lines
    UNION ALL
    SELECT local_order_date, 0, sales_quantity, 0, 0 FROM sales_fact
    UNION ALL
    SELECT date, 0, 0, sku_sales_quantity, sku_sales_quantity * count(*)
    FROM inventory_sales_master
    GROUP BY date, location_id, variant_id, sku_sales_quantity
)
SELECT date, cast(sum(ordered) AS BIGINT) AS ordered_units, cast(sum(in_fact) AS BIGINT) AS fact_units,
       cast(sum(kept) AS BIGINT) AS kept_units, cast(sum(published) AS BIGINT) AS published_units,
       published_units - ordered_units AS overcount
FROM units
GROUP BY date

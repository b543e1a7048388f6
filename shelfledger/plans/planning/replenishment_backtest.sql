-- builds on: location_sku_daily
WITH RECURSIVE days AS MATERIALIZED (
    SELECT location_id, variant_id, date, greatest(inventory_quantity, 0) AS on_hand, sales_quantity,
           CASE WHEN dayname(date) = 'Sunday' AND date < DATE '2020-12-20' AND inventory_quantity IS NOT NULL
                     AND count(*) OVER recent >= 7
                THEN cast(ceil(round(10 * avg(sales_quantity) OVER recent
                                     + 1.65 * stddev_samp(sales_quantity) OVER recent * sqrt(10), 6)) AS BIGINT)
           END AS target
    FROM location_sku_daily
    WINDOW recent AS (PARTITION BY location_id, variant_id ORDER BY date
                      RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
), starts AS (
    SELECT DISTINCT ON (location_id, variant_id) * FROM days WHERE target IS NOT NULL ORDER BY date
), replay(shop, variant, start_date, opening_stock, day, demand, lost, stock, ordered, on_order) AS (
    SELECT location_id, variant_id, date, on_hand, date, 0::BIGINT, 0::BIGINT, on_hand,
           greatest(target - on_hand, 0), greatest(target - on_hand, 0)
    FROM starts
    UNION ALL
    SELECT shop, variant, start_date, opening_stock, day + 1 AS today, greatest(sales_quantity, 0) AS wanted,
           greatest(wanted - stock, 0),
           greatest(stock - wanted, 0) + if(dayname(today) = 'Wednesday', on_order, 0) AS closing,
           greatest(target - closing, 0) AS reordered, if(dayname(today) = 'Wednesday', 0, on_order) + reordered
    FROM replay LEFT JOIN days ON location_id = shop AND variant_id = variant AND date = day + 1
    WHERE day < DATE '2020-12-20'
)
SELECT shop AS location_id, variant AS variant_id, start_date, opening_stock,
       cast(sum(demand) AS BIGINT) AS demand_units, cast(sum(lost) AS BIGINT) AS lost_units,
       cast(sum(ordered) AS BIGINT) AS ordered_units, count(*) FILTER (lost > 0) AS short_days,
       avg(stock) FILTER (day > start_date) AS mean_stock, arg_max(stock, day) AS closing_stock
FROM replay
GROUP BY ALL

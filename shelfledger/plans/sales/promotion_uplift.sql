-- builds on: price_history, net_order_lines, product_history
WITH costed AS (
    SELECT line.variant_id, local_order_date, sales_quantity, net_sales - unit_cost * net_quantity AS margin
    FROM net_order_lines line
    ASOF JOIN product_history version ON version.variant_id = line.variant_id AND local_order_date >= valid_from
    WHERE sku_price > 0 AND margin IS NOT NULL
), earning AS (
    SELECT period.*, cast(sum(margin) AS DOUBLE) / nullif(sum(sales_quantity), 0) AS unit_margin
    FROM price_history period
    LEFT JOIN costed ON costed.variant_id = period.variant_id AND local_order_date BETWEEN first_date AND last_date
    GROUP BY ALL
), periods AS (
    SELECT *, lead(first_date) OVER variant - first_date AS days, lead(price) OVER variant AS next_price,
           lag(units) OVER variant AS earlier_units, lag(unit_margin) OVER variant AS regular_margin,
           days / (first_date - lag(first_date) OVER variant) AS scale
    FROM earning
    WINDOW variant AS (PARTITION BY variant_id ORDER BY first_date)
)
SELECT variant_id, first_date, cast(days AS INT) AS days, previous_price AS regular_price, price, units,
       earlier_units * scale AS expected_units, units * price - expected_units * previous_price AS extra_revenue,
       units * unit_margin - expected_units * regular_margin AS extra_margin,
       sqrt((abs(units) + 1) * unit_margin ** 2 + (abs(earlier_units) + 1) * (scale * regular_margin) ** 2)
           AS margin_error,
       CASE WHEN extra_margin > 2 * margin_error THEN 'pays' WHEN extra_margin < -2 * margin_error THEN 'loses'
            ELSE 'unclear' END AS outcome
FROM periods
WHERE price < previous_price AND price < next_price

-- builds on: location_sku_daily, product_history
WITH months AS (
    SELECT cast(date_trunc('month', date) AS DATE) AS month_start, location_id, macro_category,
           count(DISTINCT date) AS days_counted, cast(sum(net_quantity * unit_cost) AS DECIMAL(38, 4)) AS cost_of_sales,
           sum(greatest(inventory_quantity, 0) * unit_cost) / count(DISTINCT date) AS average_stock_value
    FROM location_sku_daily stock
    JOIN product_history USING (variant_id)
    WHERE date BETWEEN valid_from AND coalesce(valid_to, date)
      AND unit_cost IS NOT NULL AND inventory_quantity IS NOT NULL
    GROUP BY ALL
)
SELECT *, cost_of_sales / nullif(average_stock_value, 0) AS turnover FROM months

-- builds on: report_dates, sales_day_totals
WITH unlocated AS (
    SELECT local_order_date AS date, variant_id, sales_quantity, refund_quantity FROM sales_day_totals WHERE NOT located
), on_grid AS (
    SELECT coalesce(list(DISTINCT variant_id), [NULL]) AS variant_ids
    FROM unlocated
    WHERE date >= (SELECT min(date) FROM report_dates) AND date <= (SELECT max(date) FROM report_dates)
), grid AS (
    SELECT *, unnest((SELECT variant_ids FROM on_grid)) AS variant_id FROM report_dates
)
SELECT date, day_of_week, 'MIA-blanks' AS location_code, cast(0 AS BIGINT) AS location_id, 'Miami' AS msa, variant_id,
       coalesce(sales_quantity, 0) AS sku_sales_quantity, coalesce(refund_quantity, 0) AS sku_refund_quantity
FROM grid LEFT JOIN unlocated USING (date, variant_id)

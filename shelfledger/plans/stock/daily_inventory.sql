-- builds on: inventory_last_per_day, report_dates
SELECT date, day_of_week, location_code, if(starts_with(location_code, 'MIA'), 'Miami', 'New MSA') AS msa,
       location_id, variant_id, product_type, product_title, inventory_quantity, current_inventory_indicator
FROM report_dates
JOIN inventory_last_per_day ON start_date <= date AND date <= end_date

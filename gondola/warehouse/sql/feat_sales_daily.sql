SELECT sales_per_day.*, month(sale_date)::INT AS "month", dayofweek(sale_date)::INT AS day_of_week,
       dayname(sale_date) IN ('Friday', 'Saturday') AS is_weekend,
       month(sale_date) = 12 AS is_december, month(sale_date) >= 11 AS is_holiday_season,
       region, foot_traffic_tier, store_format, category, subcategory, is_perishable
FROM sales_per_day LEFT JOIN raw_stores USING (store_id) LEFT JOIN raw_products USING (sku_id)

SELECT count(*) AS matched_rows, avg(abs(daily_units_sold - guess)) AS mae,
       100 * avg(abs(1 - greatest(guess, 1) / greatest(daily_units_sold, 1))) AS mape
FROM sales_per_day
JOIN (SELECT store_id, sku_id, sale_date + 364 AS sale_date, daily_units_sold AS guess
      FROM sales_per_day) USING (store_id, sku_id, sale_date)
WHERE sale_date >= '2025-08-04' AND daily_units_sold + guess IS NOT NULL

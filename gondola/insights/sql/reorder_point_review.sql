-- Fills in the days without sales. The factor is the 95% point of the normal distribution.
WITH calendar AS (
    SELECT store_id, sku_id,
           unnest(range(min(sale_date), max(sale_date) + 1, INTERVAL 1 DAY))::DATE AS sale_date
    FROM sales_per_day
    WHERE daily_units_sold IS NOT NULL
    GROUP BY store_id, sku_id
), demand AS (
    SELECT store_id, sku_id, avg(coalesce(daily_units_sold, 0)) AS daily_demand,
           var_pop(coalesce(daily_units_sold, 0)) AS demand_variance
    FROM calendar LEFT JOIN sales_per_day USING (store_id, sku_id, sale_date)
    GROUP BY ALL
)
SELECT store_id, sku_id, daily_demand, avg_lead_time_actual,
       1.6448536269514722 * sqrt(
           avg_lead_time_actual * demand_variance
           + (daily_demand * coalesce(lead_time_volatility, 0)) ** 2) AS needed_safety_stock,
       daily_demand * avg_lead_time_actual + needed_safety_stock AS needed_reorder_point,
       reorder_point, needed_reorder_point - reorder_point AS units_too_low
FROM demand
JOIN feat_replenishment_signals USING (store_id, sku_id)
LEFT JOIN raw_products USING (sku_id)
WHERE avg_lead_time_actual IS NOT NULL

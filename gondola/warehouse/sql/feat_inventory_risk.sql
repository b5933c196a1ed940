SELECT fact_inventory.* EXCLUDE (expiry_nearest_date),
       reorder_point, safety_stock, is_perishable, category, reliability_score, lead_time_days_avg,
       days_of_supply < lead_time_days_avg AS insufficient_supply_for_leadtime,
       reliability_score < 0.85 AS low_reliability_supplier
FROM fact_inventory LEFT JOIN supplied_products USING (sku_id)

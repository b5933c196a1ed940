SELECT replenishment_id, store_id, sku_id, replenishment_date, trigger_type, units_ordered,
       units_received, units_received < units_ordered AS had_shortfall, replenishment_cost,
       lead_time_actual, lead_time_actual - lead_time_days_avg AS lead_time_variance
FROM raw_replenishment_logs LEFT JOIN supplied_products USING (sku_id)

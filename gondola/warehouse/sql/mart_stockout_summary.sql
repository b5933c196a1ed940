SELECT region, store_format, category, root_cause, count(*) AS stockout_events,
       sum(estimated_lost_units)::BIGINT AS total_lost_units,
       sum(estimated_lost_revenue) AS total_lost_revenue, avg(duration_days) AS avg_duration_days,
       avg(reliability_score) AS avg_supplier_reliability,
       avg(lead_time_days_avg) AS avg_supplier_lead_time
FROM raw_stockout_events
LEFT JOIN raw_stores USING (store_id) LEFT JOIN supplied_products USING (sku_id)
GROUP BY ALL

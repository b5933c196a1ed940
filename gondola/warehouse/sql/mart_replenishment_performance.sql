SELECT region, category, supplier_name, trigger_type, count(*) AS order_count,
       sum(units_ordered)::BIGINT AS total_units_ordered,
       sum(units_received)::BIGINT AS total_units_received,
       round(10000 * sum(units_received) / nullif(sum(units_ordered), 0)) / 100
           AS fulfillment_rate_pct,
       avg(lead_time_variance) AS avg_lead_time_variance, sum(replenishment_cost) AS total_cost,
       count(*) FILTER (had_shortfall) AS shortfall_orders
FROM fact_replenishment
LEFT JOIN raw_stores USING (store_id) LEFT JOIN supplied_products USING (sku_id)
GROUP BY ALL

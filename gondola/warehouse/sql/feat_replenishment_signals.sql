SELECT store_id, sku_id, count(*) AS replenishment_count,
       avg(lead_time_actual) AS avg_lead_time_actual,
       avg(lead_time_variance) AS avg_lead_time_variance,
       stddev_samp(lead_time_actual) AS lead_time_volatility,
       avg(gap) AS avg_shortfall_units, avg(gap_pct) AS avg_shortfall_pct,
       stddev_samp(gap_pct) AS shortfall_volatility,
       count(*) FILTER (trigger_type = 'Emergency') AS emergency_order_count,
       avg(replenishment_cost) AS avg_replenishment_cost,
       max(replenishment_date) AS last_replenishment_date
FROM (
    SELECT *, units_ordered - units_received AS gap,
           CASE WHEN units_ordered <> 0 THEN 100 * gap / units_ordered END AS gap_pct
    FROM fact_replenishment
)
GROUP BY ALL

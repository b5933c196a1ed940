SELECT *, EXISTS (
    SELECT * FROM assessed_counts warning
    WHERE severity IS NOT NULL AND snapshot_date >= '2025-08-04'
      AND warning.store_id = gap.store_id AND warning.sku_id = gap.sku_id
      AND gap.stockout_date - snapshot_date BETWEEN gap.lead_days AND 14) AS catchable
FROM (
    SELECT stockout_id, store_id, sku_id, stockout_date, estimated_lost_revenue,
           coalesce(lead_time_days_avg, 7) AS lead_days
    FROM raw_stockout_events LEFT JOIN supplied_products USING (sku_id)
    WHERE stockout_date >= '2025-08-04'
) gap

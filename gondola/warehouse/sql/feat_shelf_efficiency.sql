SELECT store_id, sku_id, aisle_name, shelf_id, slot_id, capacity_units, facing_count,
       units / selling_days AS avg_daily_units_sold,
       round(10000 * units / (selling_days * nullif(capacity_units, 0))) / 10000
           AS sales_per_capacity_unit,
       round(10000 * units / (selling_days * nullif(facing_count, 0))) / 10000 AS sales_per_facing,
       category, is_perishable,
       CASE WHEN units = 0 THEN 'dead_stock'
            WHEN turnover < 0.05 THEN 'underperforming'
            WHEN turnover > 0.5 THEN 'high_velocity_undersized'
            ELSE 'balanced' END AS shelf_status
FROM (
    SELECT slot.*, assigned_sku_id AS sku_id, units, selling_days,
           units / selling_days / nullif(capacity_units, 0) AS turnover
    FROM raw_store_layout slot, LATERAL (
        SELECT coalesce(sum(daily_units_sold), 0)::DOUBLE AS units,
               greatest(count(daily_units_sold), 1) AS selling_days
        FROM sales_per_day sold
        WHERE sold.store_id = slot.store_id AND sold.sku_id = slot.assigned_sku_id
    )
    WHERE assigned_sku_id IS NOT NULL
) LEFT JOIN raw_products USING (sku_id)

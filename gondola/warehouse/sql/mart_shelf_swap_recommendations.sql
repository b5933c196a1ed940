SELECT store_id, sku_id, aisle_name, shelf_id, slot_id, capacity_units, facing_count, category,
       if(expand, 'expansion_candidate', 'removal_candidate') AS recommendation_type,
       if(expand, NULL, everywhere) AS evidence_chainwide_units,
       if(expand, avg_daily_units_sold, NULL) AS avg_daily_units_sold,
       if(expand, sales_per_capacity_unit, NULL) AS sales_per_capacity_unit
FROM (
    SELECT *, shelf_status = 'high_velocity_undersized' AS expand,
           (SELECT sum(units_sold)::BIGINT FROM raw_sales_transactions sold
            WHERE sold.sku_id = slot.sku_id) AS everywhere
    FROM feat_shelf_efficiency slot
)
WHERE expand OR (shelf_status = 'dead_stock' AND everywhere > 1000)

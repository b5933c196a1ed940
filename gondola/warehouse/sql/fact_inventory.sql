SELECT counted.* EXCLUDE (snapshot_time, load_date),
       units_on_hand <= reorder_point AS below_reorder_point,
       units_on_hand = 0 AS is_stocked_out,
       units_on_hand = 0 AND units_in_backroom > 0 AS is_phantom_inventory
FROM raw_inventory_snapshots counted LEFT JOIN raw_products USING (sku_id)

SELECT store_id, sku_id, category, snapshot_date,
       ((SELECT max(snapshot_date) FROM raw_inventory_snapshots) - snapshot_date)::INT
           AS count_age_days,
       if(expiry_nearest_date < snapshot_date, 0, expiry_nearest_date - snapshot_date)::INT
           AS days_to_expiry,
       days_of_supply, units_on_hand,
       units_on_hand - days_to_expiry * units_on_hand / days_of_supply AS units_at_risk,
       units_at_risk * unit_cost AS cost_at_risk
FROM (
    SELECT DISTINCT ON (store_id, sku_id) *
    FROM raw_inventory_snapshots
    ORDER BY snapshot_date DESC NULLS LAST, snapshot_id DESC
) LEFT JOIN raw_products USING (sku_id)
WHERE units_on_hand > 0 AND days_of_supply > days_to_expiry

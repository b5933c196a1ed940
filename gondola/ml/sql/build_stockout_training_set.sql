SELECT counted.* EXCLUDE (is_stocked_out, is_phantom_inventory),
       coalesce(gap.stockout_date - snapshot_date <= 14, false)::INT AS stockout_within_14d
FROM feat_inventory_risk counted ASOF LEFT JOIN raw_stockout_events gap
  ON gap.store_id = counted.store_id AND gap.sku_id = counted.sku_id
 AND counted.snapshot_date < gap.stockout_date
WHERE units_on_hand <> 0

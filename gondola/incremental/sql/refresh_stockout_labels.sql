SELECT snapshot_id, counted.store_id, counted.sku_id, snapshot_date,
       CASE WHEN load_date < '2025-08-04'
            THEN (count(*) FILTER (stockout_date < '2025-08-04') > 0)::INT END AS first_label,
       (count(stockout_date) > 0)::INT AS stockout_within_14d
FROM raw_inventory_snapshots counted LEFT JOIN raw_stockout_events gap
  ON gap.store_id = counted.store_id AND gap.sku_id = counted.sku_id
 AND stockout_date - snapshot_date BETWEEN 1 AND 14
WHERE units_on_hand <> 0
GROUP BY snapshot_id, counted.store_id, counted.sku_id, snapshot_date, load_date

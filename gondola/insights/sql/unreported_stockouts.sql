SELECT store_id, count(*) AS empty_shelf_days, count(*) FILTER (NOT reported) AS unreported_days,
       round(10000 * unreported_days / empty_shelf_days) / 100 AS unreported_pct
FROM (
    SELECT DISTINCT store_id, sku_id, snapshot_date, EXISTS (
        SELECT * FROM merge_stockout_updates gap
        WHERE gap.store_id = counted.store_id AND gap.sku_id = counted.sku_id
          AND snapshot_date BETWEEN stockout_date AND coalesce(restock_date, snapshot_date)
    ) AS reported
    FROM raw_inventory_snapshots counted
    WHERE units_on_hand = 0 AND store_id + sku_id IS NOT NULL AND snapshot_date IS NOT NULL
)
GROUP BY store_id

SELECT *, round(10000 * phantom_inventory_count / snapshot_count) / 100 AS phantom_inventory_pct
FROM (
    SELECT region, category, is_perishable, count(*) AS snapshot_count,
           avg(days_of_supply) AS avg_days_of_supply,
           count(*) FILTER (below_reorder_point) AS below_reorder_count,
           count(*) FILTER (is_stocked_out) AS stocked_out_count,
           count(*) FILTER (is_phantom_inventory) AS phantom_inventory_count
    FROM feat_inventory_risk LEFT JOIN raw_stores USING (store_id)
    GROUP BY ALL
)

SELECT store_id, sku_id, slot_id, 'low' AS severity, capacity_units, evidence_chainwide_units,
       format('{} at {} ({}): occupies {} capacity units but hasn''t sold here, despite selling '
              || '{:,} units chainwide. Consider reallocating this space.',
              sku_id, coalesce(store_id::TEXT, 'None'), coalesce(aisle_name, 'None'),
              coalesce(capacity_units::TEXT, 'None'), evidence_chainwide_units) AS message
FROM mart_shelf_swap_recommendations
WHERE evidence_chainwide_units IS NOT NULL
WINDOW in_store AS (
    PARTITION BY store_id ORDER BY capacity_units DESC NULLS LAST, sku_id, slot_id, aisle_name)
QUALIFY row_number() OVER in_store <= 3

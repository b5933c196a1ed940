SELECT store_id, sku_id, slot_id, 'medium' AS severity, capacity_units, sales_per_capacity_unit,
       format('{} at {} ({}): high sales velocity relative to its {}-unit space ({} units sold per '
              || 'capacity unit). Consider expanding its shelf allocation.',
              sku_id, store_id, coalesce(aisle_name, 'None'), capacity_units,
              (round_even(round(sales_per_capacity_unit * 10000) / 100, 0) / 100)::TEXT) AS message
FROM mart_shelf_swap_recommendations
WHERE evidence_chainwide_units IS NULL
WINDOW in_store AS (
    PARTITION BY store_id
    ORDER BY sales_per_capacity_unit DESC, sku_id, slot_id, aisle_name, capacity_units)
QUALIFY row_number() OVER in_store <= 3

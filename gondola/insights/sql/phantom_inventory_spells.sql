WITH closing_counts AS (
    SELECT DISTINCT ON (store_id, sku_id, snapshot_date) *
    FROM fact_inventory
    WHERE store_id IS NOT NULL AND sku_id IS NOT NULL AND snapshot_date IS NOT NULL
    ORDER BY snapshot_id DESC
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY store_id, sku_id ORDER BY snapshot_date)
            - row_number() OVER (PARTITION BY store_id, sku_id, is_phantom_inventory
                                 ORDER BY snapshot_date) AS run
    FROM closing_counts
), spells AS (
    SELECT store_id, sku_id, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
           count(*) AS snapshot_count, max(units_in_backroom) AS max_backroom_units
    FROM runs
    WHERE is_phantom_inventory
    GROUP BY store_id, sku_id, run
)
SELECT spells.*, later.snapshot_date AS next_count_date
FROM spells ASOF LEFT JOIN closing_counts later
  ON later.store_id = spells.store_id AND later.sku_id = spells.sku_id
 AND spells.last_date < later.snapshot_date

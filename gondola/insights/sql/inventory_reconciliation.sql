SELECT store_id, sku_id, snapshot_date, previous_date, opening_units, received_units, sold_units,
       closing_units,
       closing_units - opening_units - received_units + sold_units AS unexplained_units,
       unexplained_units * unit_cost AS unexplained_cost
FROM (
    SELECT *,
           (SELECT coalesce(sum(units_received), 0)::BIGINT
            FROM (SELECT DISTINCT * FROM raw_replenishment_logs) delivery
            WHERE delivery.store_id = span.store_id AND delivery.sku_id = span.sku_id
              AND replenishment_date BETWEEN previous_date + 1 AND snapshot_date) AS received_units,
           (SELECT coalesce(sum(units_sold), 0)::BIGINT
            FROM (SELECT DISTINCT * FROM raw_sales_transactions) sale
            WHERE sale.store_id = span.store_id AND sale.sku_id = span.sku_id
              AND sale_date BETWEEN previous_date + 1 AND snapshot_date) AS sold_units
    FROM (
        SELECT *, lag(snapshot_date) OVER series AS previous_date,
               lag(closing_units) OVER series AS opening_units
        FROM (
            SELECT DISTINCT ON (store_id, sku_id, snapshot_date)
                   store_id, sku_id, snapshot_date,
                   units_on_hand + units_in_backroom AS closing_units
            FROM raw_inventory_snapshots
            WHERE store_id + sku_id + closing_units IS NOT NULL AND snapshot_date IS NOT NULL
            ORDER BY snapshot_id DESC
        )
        WINDOW series AS (PARTITION BY store_id, sku_id ORDER BY snapshot_date)
    ) span
    WHERE previous_date IS NOT NULL
) LEFT JOIN raw_products USING (sku_id)

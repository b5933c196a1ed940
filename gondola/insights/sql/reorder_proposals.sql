SELECT store_id, sku_id, supplier_id, severity, snapshot_date, stock_units, sold_units, open_units,
       ceil(sold_units * (lead_time_days_avg + 14) / 30)::BIGINT
           + coalesce(safety_stock, 0) - stock_units - open_units AS need_units,
       if(sold_units > 0 AND need_units > 0,
          ceil(greatest(need_units, min_order_qty) / greatest(pack_size, 1))::BIGINT
              * greatest(pack_size, 1),
          0) AS order_units,
       order_units * unit_cost AS order_cost
FROM (
    SELECT store_id, sku_id, severity, snapshot_date,
           units_on_hand + coalesce(units_in_backroom, 0) AS stock_units,
           (SELECT coalesce(sum(units_sold), 0)::BIGINT
            FROM (SELECT DISTINCT * FROM raw_sales_transactions) sale
            WHERE sale.store_id = alert.store_id AND sale.sku_id = alert.sku_id
              AND DATE '2026-01-01' - sale_date BETWEEN 1 AND 30) AS sold_units,
           (SELECT coalesce(sum(units_ordered), 0)::BIGINT
            FROM (SELECT DISTINCT * FROM raw_replenishment_logs) placed
            WHERE placed.store_id = alert.store_id AND placed.sku_id = alert.sku_id
              AND receive_date IS NULL) AS open_units
    FROM latest_assessed_counts alert
    JOIN (SELECT DISTINCT snapshot_id, units_in_backroom FROM raw_inventory_snapshots)
    USING (snapshot_id)
    WHERE severity IS NOT NULL AND store_id IS NOT NULL
) JOIN raw_products USING (sku_id) JOIN raw_suppliers USING (supplier_id)

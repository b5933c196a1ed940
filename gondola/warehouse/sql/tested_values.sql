-- Every value of a tested column. `has_parent` is null for keys, which must be unique instead.
SELECT model, column_name, key_value, has_parent, count(*) AS row_count,
       unnest(['not_null', if(has_parent IS NULL, 'unique', 'relationships')]) AS test_name
FROM (
    SELECT 'stg_stores', 'store_id', store_id, NULL::BOOLEAN FROM raw_stores
    UNION ALL SELECT 'stg_products', 'sku_id', sku_id, NULL FROM raw_products
    UNION ALL SELECT 'stg_suppliers', 'supplier_id', supplier_id, NULL FROM raw_suppliers
    UNION ALL SELECT 'stg_stockout_events', 'stockout_id', stockout_id, NULL
        FROM raw_stockout_events
    UNION ALL SELECT 'stg_replenishment_logs', 'replenishment_id', replenishment_id, NULL
        FROM raw_replenishment_logs
    UNION ALL SELECT 'stg_sales_transactions', 'transaction_id', transaction_id, NULL
        FROM raw_sales_transactions
    UNION ALL SELECT 'stg_products', 'supplier_id', supplier_id,
        coalesce(supplier_id IN (SELECT supplier_id FROM raw_suppliers), false) FROM raw_products
    UNION ALL SELECT 'stg_stockout_events', 'store_id', store_id,
        coalesce(store_id IN (SELECT store_id FROM raw_stores), false) FROM raw_stockout_events
    UNION ALL SELECT 'stg_stockout_events', 'sku_id', sku_id,
        coalesce(sku_id IN (SELECT sku_id FROM raw_products), false) FROM raw_stockout_events
) AS tested(model, column_name, key_value, has_parent)
GROUP BY model, column_name, key_value, has_parent

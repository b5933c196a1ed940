SELECT model, layer, if(layer = 'staging', 'view', 'table') AS stored_as, row_count
FROM (
    SELECT 'stg_stores', 'staging', count(*) FROM raw_stores
    UNION ALL SELECT 'stg_products', 'staging', count(*) FROM raw_products
    UNION ALL SELECT 'stg_suppliers', 'staging', count(*) FROM raw_suppliers
    UNION ALL SELECT 'stg_promotions', 'staging', count(*) FROM raw_promotions
    UNION ALL SELECT 'stg_store_layout', 'staging', count(*) FROM raw_store_layout
    UNION ALL SELECT 'stg_stockout_events', 'staging', count(*) FROM raw_stockout_events
    UNION ALL SELECT 'stg_inventory_snapshots', 'staging', count(*) FROM raw_inventory_snapshots
    UNION ALL SELECT 'stg_replenishment_logs', 'staging', count(*) FROM raw_replenishment_logs
    UNION ALL SELECT 'stg_sales_transactions', 'staging', count(*) FROM raw_sales_transactions
    UNION ALL SELECT 'stg_demand_forecasts', 'staging', count(*) FROM raw_demand_forecasts
    UNION ALL SELECT 'dim_stores', 'core', count(*) FROM dim_stores
    UNION ALL SELECT 'dim_products', 'core', count(*) FROM raw_products
    UNION ALL SELECT 'dim_suppliers', 'core', count(*) FROM dim_suppliers
    UNION ALL SELECT 'fact_sales', 'core', count(*) FROM fact_sales
    UNION ALL SELECT 'fact_inventory', 'core', count(*) FROM fact_inventory
    UNION ALL SELECT 'fact_replenishment', 'core', count(*) FROM fact_replenishment
    UNION ALL SELECT 'fact_stockouts', 'core', count(*) FROM fact_stockouts
    UNION ALL SELECT 'feat_sales_daily', 'features', count(*) FROM feat_sales_daily
    UNION ALL SELECT 'feat_inventory_risk', 'features', count(*) FROM feat_inventory_risk
    UNION ALL SELECT 'feat_replenishment_signals', 'features', count(*)
        FROM feat_replenishment_signals
    UNION ALL SELECT 'feat_shelf_efficiency', 'features', count(*) FROM feat_shelf_efficiency
    UNION ALL SELECT 'anomaly_sales', 'anomalies', count(*) FROM anomaly_sales
    UNION ALL SELECT 'anomaly_inventory', 'anomalies', count(*) FROM anomaly_inventory
    UNION ALL SELECT 'mart_sales_performance', 'reporting', count(*) FROM mart_sales_performance
    UNION ALL SELECT 'mart_inventory_health_summary', 'reporting', count(*)
        FROM mart_inventory_health_summary
    UNION ALL SELECT 'mart_stockout_summary', 'reporting', count(*) FROM mart_stockout_summary
    UNION ALL SELECT 'mart_replenishment_performance', 'reporting', count(*)
        FROM mart_replenishment_performance
    UNION ALL SELECT 'mart_shelf_swap_recommendations', 'reporting', count(*)
        FROM mart_shelf_swap_recommendations
) AS built(model, layer, row_count)

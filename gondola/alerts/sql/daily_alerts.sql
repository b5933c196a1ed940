SELECT alert_type, severity, store_id, sku_id, category, message, '2026-01-01 06:00:00' AS run_date
FROM (
    SELECT 'stockout_risk' AS alert_type, * FROM alerts_stockout_risk
    UNION ALL BY NAME SELECT 'sales_anomaly' AS alert_type, * FROM alerts_sales_anomaly
    UNION ALL BY NAME SELECT 'inventory_anomaly' AS alert_type, * FROM alerts_inventory_anomaly
    UNION ALL BY NAME SELECT 'shelf_removal_candidate' AS alert_type, * FROM alerts_shelf_removal
    UNION ALL BY NAME SELECT 'shelf_expansion_candidate' AS alert_type, *
        FROM alerts_shelf_expansion
)

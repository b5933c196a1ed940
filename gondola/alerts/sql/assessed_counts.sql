SELECT DISTINCT
       store_id, sku_id, snapshot_id, snapshot_date, units_on_hand, days_of_supply, category,
       CASE WHEN units_on_hand <> 0 AND days_of_supply < lead_time_days_avg
            THEN if(units_on_hand <= reorder_point, 'critical', 'high') END AS severity
FROM feat_inventory_risk

SELECT 'fact_sales' AS table_name, column_name, x::DOUBLE AS x
FROM fact_sales
UNPIVOT INCLUDE NULLS (x FOR column_name IN (units_sold, unit_price_actual, revenue, gross_margin))
UNION ALL
SELECT 'fact_stockouts', column_name, x
FROM fact_stockouts
UNPIVOT INCLUDE NULLS (
    x FOR column_name IN (duration_days, estimated_lost_units, estimated_lost_revenue))
UNION ALL
SELECT 'fact_inventory', column_name, x
FROM fact_inventory
UNPIVOT INCLUDE NULLS (x FOR column_name IN (days_of_supply, units_on_hand, units_in_backroom))
UNION ALL
SELECT 'fact_replenishment', column_name, x
FROM fact_replenishment
UNPIVOT INCLUDE NULLS (
    x FOR column_name IN (lead_time_actual, lead_time_variance, replenishment_cost))

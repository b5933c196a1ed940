SELECT feature, flag_value, count(*) AS row_count,
       count(*) FILTER (units_on_hand = 0) AS stocked_out_count,
       round(10000 * stocked_out_count / row_count) / 100 AS effect
FROM feat_inventory_risk UNPIVOT INCLUDE NULLS (
    flag_value FOR feature IN (insufficient_supply_for_leadtime, low_reliability_supplier))
GROUP BY feature, flag_value
UNION ALL
SELECT feature, flag_value, count(*), NULL, avg(daily_units_sold)
FROM feat_sales_daily UNPIVOT INCLUDE NULLS (
    flag_value FOR feature IN (is_weekend, is_holiday_season))
GROUP BY feature, flag_value
UNION ALL
SELECT 'lead_time_volatility', NULL, count(lead_time_volatility + avg_shortfall_pct), NULL,
       nullif(corr(lead_time_volatility, avg_shortfall_pct), 'NaN')
FROM feat_replenishment_signals

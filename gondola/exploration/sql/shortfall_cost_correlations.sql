SELECT 'avg_shortfall_pct' AS x_name, 'avg_replenishment_cost' AS y_name,
       count(avg_shortfall_pct + avg_replenishment_cost) AS pair_count,
       nullif(corr(avg_shortfall_pct, avg_replenishment_cost), 'NaN') AS correlation
FROM feat_replenishment_signals
UNION ALL
SELECT 'shortfall_volatility', 'avg_replenishment_cost',
       count(shortfall_volatility + avg_replenishment_cost),
       nullif(corr(shortfall_volatility, avg_replenishment_cost), 'NaN')
FROM feat_replenishment_signals
UNION ALL
SELECT 'avg_shortfall_pct', 'emergency_order_count', count(avg_shortfall_pct),
       nullif(corr(avg_shortfall_pct, emergency_order_count), 'NaN')
FROM feat_replenishment_signals

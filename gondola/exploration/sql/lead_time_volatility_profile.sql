SELECT 'feat_replenishment_signals' AS table_name, column_name, count(x) AS value_count,
       avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q1, median(x) AS median_value, quantile_cont(x, 0.75) AS q3,
       max(x) AS max_value
FROM (
    SELECT lead_time_volatility, avg_shortfall_pct
    FROM feat_replenishment_signals
    WHERE lead_time_volatility + avg_shortfall_pct IS NOT NULL
) UNPIVOT (x FOR column_name IN (lead_time_volatility, avg_shortfall_pct))
GROUP BY column_name

SELECT 'missing_value_audit' AS section, 1 AS chapter, count(*) AS row_count
FROM missing_value_audit
UNION ALL SELECT 'numeric_profile', 2, count(*) FROM numeric_profile
UNION ALL SELECT 'numeric_histograms', 2, count(*) FROM numeric_histograms
UNION ALL SELECT 'numeric_density', 2, 200 * count(*) FROM numeric_profile
    WHERE min_value < max_value
UNION ALL SELECT 'iqr_outliers', 3, count(*) FROM iqr_outliers
UNION ALL SELECT 'lead_time_stockout_correlation', 4, count(*) FROM lead_time_stockout_correlation
UNION ALL SELECT 'revenue_by_traffic_tier', 4, count(*) FROM revenue_by_traffic_tier
UNION ALL SELECT 'monthly_revenue_trend', 5, count(*) FROM monthly_revenue_trend
UNION ALL SELECT 'revenue_by_weekday', 5, count(*) FROM revenue_by_weekday

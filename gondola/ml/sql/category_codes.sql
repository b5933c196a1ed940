SELECT data_set, feature, feature_value,
       if(feature_value IS NULL, -1, rank() OVER (
           PARTITION BY data_set, feature ORDER BY feature_value NULLS LAST) - 1)::INT AS code,
       count(*) AS row_count
FROM (
    SELECT 'stockout' AS data_set, 'category' AS feature, category AS feature_value
    FROM build_stockout_training_set
    UNION ALL
    SELECT 'forecast', feature, feature_value
    FROM build_forecast_set
    UNPIVOT INCLUDE NULLS (feature_value FOR feature IN (category, region, foot_traffic_tier))
)
GROUP BY data_set, feature, feature_value

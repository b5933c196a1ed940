SELECT store_id, sku_id, sale_date, 'watch' AS severity, anomaly_type, z_score,
       printf('%s at %s on %s: unusual sales %s (z-score %.1f).',
              coalesce(sku_id::TEXT, 'None'), coalesce(store_id::TEXT, 'None'),
              sale_date::TIMESTAMP::TEXT, anomaly_type, z_score) AS message
FROM anomaly_sales
QUALIFY is_anomaly AND max(sale_date) OVER () - sale_date <= 7
ORDER BY sale_date DESC, store_id NULLS LAST, sku_id NULLS LAST
LIMIT 50

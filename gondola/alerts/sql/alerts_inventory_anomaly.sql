SELECT store_id, sku_id, snapshot_date, 'watch' AS severity, day_over_day_change,
       printf('%s at %s on %s: unexplained inventory %s of %d units.',
              coalesce(sku_id::TEXT, 'None'), coalesce(store_id::TEXT, 'None'),
              snapshot_date::TIMESTAMP::TEXT, if(day_over_day_change < 0, 'drop', 'spike'),
              abs(day_over_day_change)) AS message
FROM scored_stock_changes
QUALIFY is_anomaly AND max(snapshot_date) OVER () - snapshot_date <= 7
ORDER BY snapshot_date DESC, store_id NULLS LAST, sku_id NULLS LAST, snapshot_id
LIMIT 50

SELECT store_id, sku_id, severity, category, days_of_supply,
       printf('%s at %s: only %.1f days of supply left, below the supplier''s typical lead time. '
              || 'Reorder now.',
              coalesce(sku_id::TEXT, 'None'), coalesce(store_id::TEXT, 'None'),
              days_of_supply) AS message
FROM latest_assessed_counts
WHERE severity IS NOT NULL

SELECT * FROM alerts_stockout_risk
WHERE severity = 'critical'
ORDER BY store_id NULLS LAST, sku_id NULLS LAST
LIMIT 5

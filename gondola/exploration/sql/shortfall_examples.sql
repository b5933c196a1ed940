SELECT replenishment_id, units_ordered, units_received, had_shortfall
FROM fact_replenishment
ORDER BY ALL NULLS LAST
LIMIT 10

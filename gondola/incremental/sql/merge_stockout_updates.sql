SELECT DISTINCT ON (stockout_id) *
FROM fact_stockouts
ORDER BY restock_date DESC NULLS LAST, duration_days DESC NULLS LAST,
         estimated_lost_units DESC NULLS LAST, estimated_lost_revenue DESC NULLS LAST,
         stockout_date DESC NULLS LAST, store_id DESC NULLS LAST, sku_id DESC NULLS LAST,
         root_cause DESC NULLS LAST

SELECT (row_number() OVER (ORDER BY gross_margin, transaction_id))::INT AS loss_rank,
       transaction_id, store_id, sku_id, category, unit_price_actual, unit_cost, units_sold,
       gross_margin, is_promoted
FROM fact_sales JOIN raw_products USING (sku_id)
WHERE gross_margin < 0
QUALIFY loss_rank <= 15

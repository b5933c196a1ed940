SELECT transaction_id, store_id, sku_id, sale_date, units_sold, unit_price_actual, revenue,
       (unit_price_actual - unit_cost) * units_sold AS gross_margin, is_promoted, promotion_id
FROM raw_sales_transactions LEFT JOIN raw_products USING (sku_id)

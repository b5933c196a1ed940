WITH loads AS (
    SELECT (region, category, date_trunc('month', sale_date)::DATE) AS cell,
           max(1 + (load_date >= '2025-12-01')::INT + (load_date >= '2026-01-01')::INT) AS last_load
    FROM raw_sales_transactions
    LEFT JOIN raw_stores USING (store_id) LEFT JOIN raw_products USING (sku_id)
    GROUP BY ALL
)
SELECT mart_sales_performance.*, last_load
FROM mart_sales_performance JOIN loads ON cell IS NOT DISTINCT FROM (region, category, sale_month)

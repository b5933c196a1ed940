SELECT region, category, date_trunc('month', sale_date)::DATE AS sale_month,
       sum(units_sold)::BIGINT AS total_units_sold, sum(revenue) AS total_revenue,
       sum(gross_margin) AS total_gross_margin, sum(if(is_promoted, revenue, 0)) AS promo_revenue,
       count(DISTINCT sku_id) AS distinct_skus_sold
FROM fact_sales LEFT JOIN raw_stores USING (store_id) LEFT JOIN raw_products USING (sku_id)
GROUP BY ALL

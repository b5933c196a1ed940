SELECT foot_traffic_tier, count(*) AS line_count, avg(revenue) AS avg_revenue
FROM raw_sales_transactions JOIN raw_stores USING (store_id)
GROUP BY ALL

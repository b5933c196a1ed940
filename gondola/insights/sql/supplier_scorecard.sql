SELECT supplier_id, supplier_name, reliability_score, sales_revenue,
       coalesce(orders, 0) AS order_count, fulfillment_rate_pct, avg_lead_time_variance,
       coalesce(counts, 0) AS snapshot_count, coalesce(empty_shelves, 0) AS stocked_out_count,
       coalesce(reports, 0) AS stockout_events, lost_revenue
FROM raw_suppliers
LEFT JOIN (SELECT supplier_id, sum(revenue) AS sales_revenue
           FROM fact_sales JOIN raw_products USING (sku_id) GROUP BY ALL) USING (supplier_id)
LEFT JOIN (SELECT supplier_id, count(*) AS orders,
                  avg(lead_time_variance) AS avg_lead_time_variance,
                  100 * sum(units_received) / nullif(sum(units_ordered), 0) AS fulfillment_rate_pct
           FROM fact_replenishment JOIN raw_products USING (sku_id)
           GROUP BY ALL) USING (supplier_id)
LEFT JOIN (SELECT supplier_id, count(*) AS counts, count(*) FILTER (is_stocked_out) AS empty_shelves
           FROM fact_inventory JOIN raw_products USING (sku_id) GROUP BY ALL) USING (supplier_id)
LEFT JOIN (SELECT supplier_id, count(*) AS reports, sum(estimated_lost_revenue) AS lost_revenue
           FROM fact_stockouts JOIN raw_products USING (sku_id) GROUP BY ALL) USING (supplier_id)

SELECT store_id, sku_id, sale_date, sum(units_sold)::BIGINT AS daily_units_sold,
       sum(revenue) AS daily_revenue, avg(unit_price_actual) AS avg_price,
       coalesce(bool_or(is_promoted), false)::INT AS was_promoted
FROM raw_sales_transactions
GROUP BY ALL

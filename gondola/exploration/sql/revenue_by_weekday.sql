SELECT dayname(sale_date) AS day_of_week, isodow(sale_date)::INT AS day_no,
       avg(revenue) AS avg_revenue
FROM raw_sales_transactions
GROUP BY ALL

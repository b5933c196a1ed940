SELECT date_trunc('month', sale_date)::DATE AS sale_month, sum(revenue) AS revenue
FROM raw_sales_transactions
GROUP BY ALL

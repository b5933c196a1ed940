WITH last_word AS (
    SELECT DISTINCT ON (store_id, sku_id, forecast_date) *, forecast_date AS sale_date
    FROM raw_demand_forecasts
    WHERE store_id IS NOT NULL AND sku_id IS NOT NULL AND forecast_units IS NOT NULL
      AND created_at::DATE < forecast_date
    ORDER BY created_at DESC, forecast_id DESC
), with_actuals AS (
    SELECT *, coalesce(daily_units_sold, 0) AS actual
    FROM last_word LEFT JOIN sales_per_day USING (store_id, sku_id, sale_date)
)
SELECT forecast_method, count(*) AS forecast_count, avg(abs(forecast_units - actual)) AS mae,
       avg(forecast_units - actual) AS bias,
       100 * avg(abs(1 - greatest(forecast_units, 1) / greatest(actual, 1))) AS mape,
       avg((actual BETWEEN lower_bound_90 AND upper_bound_90)::INT)
           FILTER (lower_bound_90 + upper_bound_90 IS NOT NULL) AS coverage
FROM with_actuals
GROUP BY ALL

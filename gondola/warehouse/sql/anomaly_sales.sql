-- The margin on the limit keeps a score of exactly 3 from being flagged through rounding.
SELECT store_id, sku_id, sale_date, daily_units_sold,
       list_avg(history) AS rolling_mean_30d, list_stddev_samp(history) AS rolling_std_30d,
       (daily_units_sold - rolling_mean_30d) / nullif(rolling_std_30d, 0) AS z_score,
       if(rolling_std_30d > 0, abs(z_score) > 3 + 1e-12, false) AS is_anomaly,
       CASE WHEN is_anomaly THEN if(z_score > 0, 'spike', 'drop') END AS anomaly_type
FROM (
    SELECT *, list(daily_units_sold) OVER earlier AS history
    FROM sales_per_day
    WINDOW earlier AS (PARTITION BY store_id, sku_id ORDER BY sale_date NULLS LAST
                       ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
)
WHERE len(history) = 30 AND list_count(history) > 0

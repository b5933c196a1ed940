SELECT * EXCLUDE (daily_revenue, avg_price, was_promoted, store_format, subcategory, history),
       history[-1] AS units_lag_1d, history[-7] AS units_lag_7d,
       list_avg(history[-7:]) AS units_rolling_avg_7d, list_avg(history) AS units_rolling_avg_30d
FROM (
    SELECT *, list(daily_units_sold) OVER earlier AS history
    FROM feat_sales_daily
    WINDOW earlier AS (PARTITION BY store_id, sku_id ORDER BY sale_date NULLS LAST
                       ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
)
WHERE history[-7] IS NOT NULL

WITH signal_values AS (
    SELECT store_id, sku_id, measure, x
    FROM feat_replenishment_signals
    UNPIVOT INCLUDE NULLS (x FOR measure IN (avg_shortfall_pct, shortfall_volatility))
), described AS (
    SELECT measure, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_value,
           min(x) AS min_value, quantile_cont(x, 0.25) AS q1, median(x) AS median_value,
           quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM signal_values
    GROUP BY ALL
), paired AS (
    SELECT measure, count(x + units_on_hand) AS pair_count,
           avg(x) FILTER (units_on_hand = 0) AS mean_stocked_out,
           avg(x) FILTER (units_on_hand <> 0) AS mean_in_stock,
           nullif(corr(x, (units_on_hand = 0)::INT), 'NaN') AS correlation
    FROM signal_values LEFT JOIN raw_inventory_snapshots USING (store_id, sku_id)
    GROUP BY ALL
)
SELECT * FROM described JOIN paired USING (measure)

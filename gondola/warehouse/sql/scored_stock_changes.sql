-- Copies tie in the sort order, so the counts are numbered once and looked up by that number.
WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (
        PARTITION BY store_id, sku_id ORDER BY snapshot_date NULLS LAST, snapshot_id) AS step
    FROM raw_inventory_snapshots
), changes AS (
    SELECT *, lag(units_on_hand) OVER (PARTITION BY store_id, sku_id ORDER BY step) AS previous
    FROM numbered
), histories AS (
    SELECT *, list(units_on_hand - previous) OVER (
        PARTITION BY store_id, sku_id ORDER BY step
        ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS history
    FROM changes
)
SELECT snapshot_id, store_id, sku_id, snapshot_date, units_on_hand,
       previous AS prev_units_on_hand, units_on_hand - previous AS day_over_day_change,
       (day_over_day_change - list_avg(history)) / nullif(list_stddev_samp(history), 0) AS z_score,
       if(list_stddev_samp(history) > 0, abs(z_score) > 3 + 1e-12, false) AS is_anomaly
FROM histories
WHERE step > 30 AND list_count(history) > 0

WITH numbers AS (
    SELECT snapshot_id, side, stockout_within_14d,
           COLUMNS(* EXCLUDE (snapshot_id, side, stockout_within_14d))::DOUBLE
    FROM (
        SELECT stockout_split.* EXCLUDE (store_id, sku_id, snapshot_date) REPLACE (code AS category)
        FROM stockout_split JOIN category_codes
          ON data_set = 'stockout' AND feature_value IS NOT DISTINCT FROM category
    )
), cells AS (
    SELECT *
    FROM (SELECT row_number() OVER () AS row_no, * FROM numbers)
    UNPIVOT INCLUDE NULLS (x FOR feature IN (
        COLUMNS(* EXCLUDE (row_no, snapshot_id, side, stockout_within_14d))))
), scaling AS (
    SELECT feature, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS deviation
    FROM cells
    WHERE side = 'train'
    GROUP BY ALL
)
SELECT * EXCLUDE (row_no)
FROM (
    SELECT cells.* REPLACE (coalesce((x - mean) / deviation, 0) AS x)
    FROM cells LEFT JOIN scaling USING (feature)
) PIVOT (first(x) FOR feature IN (
    'units_on_hand', 'units_in_backroom', 'days_of_supply', 'reorder_point', 'safety_stock',
    'below_reorder_point', 'insufficient_supply_for_leadtime', 'low_reliability_supplier',
    'is_perishable', 'category', 'reliability_score', 'lead_time_days_avg'))

WITH cells AS (
    SELECT if(snapshot_date < '2025-08-04', NULL, date_trunc('month', snapshot_date)::DATE) AS month,
           feature, cell,
           feature IN ('units_on_hand', 'units_in_backroom', 'days_of_supply', 'reorder_point',
                       'safety_stock', 'reliability_score', 'lead_time_days_avg') AS is_numeric
    FROM (
        SELECT snapshot_date,
               COLUMNS(* EXCLUDE (snapshot_id, store_id, sku_id, snapshot_date,
                                  stockout_within_14d))::TEXT
        FROM build_stockout_training_set
        WHERE snapshot_date IS NOT NULL
    ) UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE snapshot_date)))
), deciles AS (
    SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS cuts
    FROM (
        SELECT feature, list_sort(list(try_cast(cell AS DOUBLE))) AS sorted
        FROM cells WHERE month IS NULL AND is_numeric AND cell IS NOT NULL GROUP BY feature
    )
), bins AS (
    SELECT month, feature,
           CASE WHEN cell IS NULL THEN 'null'
                WHEN NOT is_numeric THEN '=' || cell
                ELSE coalesce(len([1 FOR cut IN cuts IF cut < try_cast(cell AS DOUBLE)]), 0)::TEXT
           END AS bin,
           count(*) AS size
    FROM cells LEFT JOIN deciles USING (feature)
    GROUP BY ALL
), compared AS (
    SELECT snapshot_month, feature, bin,
           sum(if(month IS NULL, 0, size)) AS own, sum(if(month IS NULL, size, 0)) AS base,
           sum(own) OVER whole AS all_own, sum(base) OVER whole AS all_base
    FROM (SELECT DISTINCT month AS snapshot_month FROM bins WHERE month IS NOT NULL)
    JOIN bins ON coalesce(month = snapshot_month, true)
    GROUP BY snapshot_month, feature, bin
    WINDOW whole AS (PARTITION BY snapshot_month, feature)
)
SELECT snapshot_month, feature, sum(own)::BIGINT AS row_count,
       sum(if(bin = 'null', own, 0))::BIGINT AS null_count,
       sum((p - q) * ln(p / q)) FILTER (all_base > 0) AS psi
FROM (
    SELECT *, greatest(own / all_own, 1e-4) AS p, greatest(base / greatest(all_base, 1), 1e-4) AS q
    FROM compared
)
GROUP BY ALL

WITH sizes AS (
    SELECT stockout_within_14d, count(*) AS row_count,
           count(*) FILTER (side = 'train') AS train_rows
    FROM stockout_split
    GROUP BY ALL
)
SELECT stockout_within_14d, row_count,
       round(10000 * row_count / sum(row_count) OVER ()) / 100 AS share_pct, train_rows,
       sum(train_rows) OVER () / nullif(2 * train_rows, 0) AS balanced_weight,
       if(stockout_within_14d = 0, 1,
          (sum(train_rows) OVER () - train_rows) / nullif(train_rows, 0)) AS ratio_weight
FROM sizes

SELECT 'stockout' AS data_set, side, count(*) AS row_count, min(snapshot_date) AS first_date,
       max(snapshot_date) AS last_date, sum(stockout_within_14d)::BIGINT AS target_sum
FROM stockout_split
GROUP BY side
UNION ALL
SELECT 'forecast', side, count(*), min(sale_date), max(sale_date), sum(daily_units_sold)::BIGINT
FROM forecast_split
GROUP BY side

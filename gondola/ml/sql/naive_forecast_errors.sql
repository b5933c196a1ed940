SELECT model, count(*) AS test_rows, avg(abs(daily_units_sold - guess)) AS mae,
       100 * avg(abs(1 - greatest(guess, 1) / greatest(daily_units_sold, 1))) AS mape
FROM forecast_split UNPIVOT (guess FOR model IN (
    units_lag_7d AS naive_lag_7,
    units_rolling_avg_7d AS naive_avg_7,
    units_rolling_avg_30d AS naive_avg_30))
WHERE side = 'test' AND daily_units_sold IS NOT NULL
GROUP BY ALL

SELECT table_name, column_name, q1, q3, lower_fence, upper_fence,
       count(*) FILTER (x NOT BETWEEN lower_fence AND upper_fence) AS outlier_count,
       count(*) AS total_rows, round(10000 * outlier_count / total_rows) / 100 AS outlier_pct
FROM key_measure_values
JOIN (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
      FROM numeric_profile) USING (table_name, column_name)
WHERE column_name IN ('units_sold', 'duration_days', 'lead_time_actual')
GROUP BY table_name, column_name, q1, q3, lower_fence, upper_fence

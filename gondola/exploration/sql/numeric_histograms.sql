WITH bounds AS (
    SELECT table_name, column_name, min(x) - if(min(x) = max(x), 0.5, 0) AS lo,
           max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM key_measure_values
    WHERE x IS NOT NULL
    GROUP BY ALL
), binned AS (
    SELECT table_name, column_name, least(49, floor((50 * (x - lo)) / (hi - lo)))::INT AS bin_no, x
    FROM key_measure_values JOIN bounds USING (table_name, column_name)
)
SELECT table_name, column_name, bin_no, lo + bin_no * (hi - lo) / 50 AS bin_start,
       lo + (bin_no + 1) * (hi - lo) / 50 AS bin_end, count(x) AS value_count
FROM (SELECT *, unnest(range(50))::INT AS bin_no FROM bounds)
LEFT JOIN binned USING (table_name, column_name, bin_no)
GROUP BY ALL

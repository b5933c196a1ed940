SELECT *, failures = 0 AS passed
FROM (
    SELECT test_name, model, column_name,
           if(test_name = 'unique', count(row_count), coalesce(sum(row_count), 0))::BIGINT
               AS failures
    FROM (SELECT DISTINCT test_name, model, column_name FROM tested_values)
    LEFT JOIN warehouse_test_failures USING (test_name, model, column_name)
    GROUP BY test_name, model, column_name
)

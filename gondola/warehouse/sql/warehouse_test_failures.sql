SELECT test_name, model, column_name, key_value AS bad_value, row_count
FROM tested_values
WHERE CASE test_name WHEN 'not_null' THEN key_value IS NULL
                     WHEN 'unique' THEN key_value IS NOT NULL AND row_count > 1
                     ELSE key_value IS NOT NULL AND NOT has_parent END

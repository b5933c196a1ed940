SELECT file_id, column_no, column_name, count(cell) AS value_count,
       CASE WHEN bool_and(list_contains(fits, 'boolean')) THEN 'boolean'
            WHEN bool_and(list_contains(fits, 'bigint')) THEN 'bigint'
            WHEN bool_and(list_contains(fits, 'double')) THEN 'double'
            WHEN bool_and(list_contains(fits, 'date')) THEN 'date'
            ELSE 'string' END AS inferred_type
FROM (
    SELECT file_id, generate_subscripts(header, 1)::INT AS column_no, unnest(header) AS column_name
    FROM sales_file_fields
    WHERE line_no = 1
) LEFT JOIN sales_file_cells USING (file_id, column_no, column_name)
GROUP BY file_id, column_no, column_name

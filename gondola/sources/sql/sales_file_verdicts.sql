WITH declared(place, column_name, kind) AS (
    VALUES (1, 'transaction_id', 'bigint'), (2, 'store_id', 'bigint'), (3, 'sku_id', 'bigint'),
           (4, 'sale_date', 'date'), (5, 'units_sold', 'bigint'),
           (6, 'unit_price_actual', 'double'), (7, 'revenue', 'double'),
           (8, 'is_promoted', 'boolean'), (9, 'promotion_id', 'string')
), checked AS (
    SELECT file_id, line_no, map_from_entries(list((column_name, cell))) AS cells,
           arg_min(column_name, place) FILTER (NOT list_contains(fits, kind)) AS misfit
    FROM sales_file_cells JOIN declared USING (column_name)
    WHERE column_no = list_position(header, column_name)
    GROUP BY ALL
)
SELECT file_id, line_no, file_name, arrived_at, raw_line, cells,
       CASE WHEN len(fields) IS DISTINCT FROM len(header) OR fields IS NULL THEN 'field_count'
            WHEN cells['transaction_id'] IS NULL THEN 'missing_id'
            WHEN misfit IS NOT NULL THEN 'bad_value' END AS reason,
       if(reason = 'bad_value', misfit, NULL) AS bad_column
FROM sales_file_fields LEFT JOIN checked USING (file_id, line_no)
WHERE line_no > 1

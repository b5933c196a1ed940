SELECT file_id, line_no, file_name, raw_line, reason, bad_column
FROM sales_file_verdicts
WHERE reason IS NOT NULL

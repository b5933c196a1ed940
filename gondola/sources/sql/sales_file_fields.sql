-- Every non-empty line of every file with its fields, and with those of the file's header.
WITH bodies AS (
    SELECT file_id, file_name, arrived_at,
           regexp_split_to_array(ltrim(body, chr(65279)), '\r?\n') AS lines
    FROM raw_sales_files
), numbered AS (
    SELECT * EXCLUDE (lines), generate_subscripts(lines, 1)::INT AS line_no,
           unnest(lines) AS raw_line
    FROM bodies
), parsed AS (
    SELECT *, CASE WHEN len(regexp_extract_all(raw_line, '"')) % 2 = 0 THEN list_transform(
        regexp_extract_all(raw_line || ',', '((?:"[^"]*"|[^,"])*),', 1),
        lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)) END AS fields
    FROM numbered
    WHERE raw_line <> ''
)
SELECT line.*, list_transform(top.fields, lambda name: lower(name)) AS header
FROM parsed line JOIN parsed top ON top.file_id = line.file_id AND top.line_no = 1

-- Every non-empty value of a line that has as many fields as its header, with the types it fits.
SELECT *, ['string',
           if(lower(cell) IN ('true', 'false'), 'boolean', ''),
           if(regexp_full_match(cell, '[-+]?\d+') AND try_cast(cell AS BIGINT) IS NOT NULL,
              'bigint', ''),
           if(regexp_full_match(cell, '[-+]?(\d+|\d+\.\d*|\.\d+)'), 'double', ''),
           if(regexp_full_match(cell, '\d{4}-\d\d-\d\d') AND try_cast(cell AS DATE) IS NOT NULL,
              'date', '')
          ] AS fits
FROM (
    SELECT file_id, line_no, header, generate_subscripts(header, 1)::INT AS column_no,
           unnest(header) AS column_name, unnest(fields) AS cell
    FROM sales_file_fields
    WHERE line_no > 1 AND len(fields) = len(header)
)
WHERE cell <> ''

-- Every text that stands in a date column, with the date that it spells, if any.
SELECT text,
       CASE WHEN regexp_full_match(trim(text, ' '), '\d{4}-\d\d-\d\d( \d\d?:\d\d(:\d\d(\.\d+)?)?)?')
            THEN try_cast(left(trim(text, ' '), 10) AS DATE) END AS spelled
FROM (
    SELECT open_date AS text FROM raw_stores
    UNION SELECT contract_start FROM raw_suppliers
    UNION SELECT start_date FROM raw_promotions
    UNION SELECT end_date FROM raw_promotions
)

SELECT raw_suppliers.* REPLACE (spelled AS contract_start)
FROM raw_suppliers LEFT JOIN text_dates ON text = contract_start

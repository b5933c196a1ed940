SELECT raw_stores.* REPLACE (spelled AS open_date)
FROM raw_stores LEFT JOIN text_dates ON text = open_date

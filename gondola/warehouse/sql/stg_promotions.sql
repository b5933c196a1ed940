SELECT offer.* REPLACE (opening.spelled AS start_date, closing.spelled AS end_date)
FROM raw_promotions offer
LEFT JOIN text_dates opening ON opening.text = offer.start_date
LEFT JOIN text_dates closing ON closing.text = offer.end_date

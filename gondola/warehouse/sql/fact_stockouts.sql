SELECT *, restock_date IS NULL AS is_ongoing FROM raw_stockout_events

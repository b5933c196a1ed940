SELECT * EXCLUDE (snapshot_id) FROM scored_stock_changes

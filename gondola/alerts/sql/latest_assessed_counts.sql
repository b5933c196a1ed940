SELECT DISTINCT ON (store_id, sku_id) *
FROM assessed_counts
ORDER BY snapshot_date DESC NULLS LAST, snapshot_id DESC

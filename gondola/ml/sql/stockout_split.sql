SELECT *, if(5 * row_number() OVER (ORDER BY snapshot_date NULLS LAST, snapshot_id)
             <= 4 * count(*) OVER (), 'train', 'test') AS side
FROM build_stockout_training_set

SELECT count(*) AS pair_count, count(lead_time_variance + duration_days) AS complete_pairs,
       nullif(corr(lead_time_variance, duration_days), 'NaN') AS correlation
FROM fact_replenishment JOIN fact_stockouts USING (store_id, sku_id)

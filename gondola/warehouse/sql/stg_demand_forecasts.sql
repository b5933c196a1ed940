SELECT * REPLACE (created_at::DATE AS created_at) FROM raw_demand_forecasts

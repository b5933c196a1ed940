SELECT *, if(5 * row_number() OVER (
                 ORDER BY sale_date NULLS LAST, store_id NULLS LAST, sku_id NULLS LAST)
             <= 4 * count(*) OVER (), 'train', 'test') AS side
FROM build_forecast_set

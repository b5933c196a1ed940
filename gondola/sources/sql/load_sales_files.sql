SELECT file_id, line_no,
       try_cast(cells['transaction_id'] AS BIGINT) AS transaction_id,
       try_cast(cells['store_id'] AS BIGINT) AS store_id,
       try_cast(cells['sku_id'] AS BIGINT) AS sku_id,
       try_cast(cells['sale_date'] AS DATE) AS sale_date,
       try_cast(cells['units_sold'] AS BIGINT) AS units_sold,
       try_cast(cells['unit_price_actual'] AS DOUBLE) AS unit_price_actual,
       try_cast(cells['revenue'] AS DOUBLE) AS revenue,
       lower(cells['is_promoted']) = 'true' AS is_promoted,
       cells['promotion_id'] AS promotion_id
FROM sales_file_verdicts
WHERE reason IS NULL

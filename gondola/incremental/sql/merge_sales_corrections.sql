WITH newest AS (
    SELECT DISTINCT ON (transaction_id) load_sales_files.*
    FROM load_sales_files JOIN raw_sales_files USING (file_id)
    ORDER BY arrived_at DESC, file_id DESC, line_no DESC
)
SELECT DISTINCT * EXCLUDE (load_date), 'kept' AS origin, NULL::BIGINT AS file_id
FROM raw_sales_transactions ANTI JOIN newest USING (transaction_id)
UNION ALL
SELECT * EXCLUDE (file_id, line_no),
       if(transaction_id IN (SELECT transaction_id FROM raw_sales_transactions),
          'updated', 'inserted'),
       file_id
FROM newest

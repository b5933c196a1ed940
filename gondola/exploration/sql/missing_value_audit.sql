WITH null_flags AS (
    SELECT 'fact_sales' AS table_name, COLUMNS(*) IS NULL FROM fact_sales
    UNION ALL BY NAME SELECT 'fact_stockouts' AS table_name, COLUMNS(*) IS NULL FROM fact_stockouts
    UNION ALL BY NAME SELECT 'fact_inventory' AS table_name, COLUMNS(*) IS NULL FROM fact_inventory
    UNION ALL BY NAME SELECT 'fact_replenishment' AS table_name, COLUMNS(*) IS NULL
        FROM fact_replenishment
    UNION ALL BY NAME SELECT 'dim_stores' AS table_name, COLUMNS(*) IS NULL FROM dim_stores
    UNION ALL BY NAME SELECT 'dim_products' AS table_name, COLUMNS(*) IS NULL FROM raw_products
    UNION ALL BY NAME SELECT 'dim_suppliers' AS table_name, COLUMNS(*) IS NULL FROM dim_suppliers
)
SELECT table_name, column_name, count(*) AS total_rows, count(*) FILTER (missing) AS null_count,
       round(10000 * null_count / total_rows) / 100 AS null_pct
FROM null_flags UNPIVOT (missing FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
GROUP BY table_name, column_name
HAVING null_count > 0

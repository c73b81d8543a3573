-- uses: dim_dates
SELECT 'dim_customers' AS table_name, count(*) AS rows_before, count(*) AS rows_after FROM dim_customers
UNION ALL SELECT 'dim_products', count(*), count(*) FROM dim_products
UNION ALL SELECT 'dim_dates', (SELECT count(*) FROM dim_dates), count(DISTINCT order_date) FROM document_facts
UNION ALL SELECT 'fact_order_lines', (SELECT count(*) FROM fact_order_lines), count(*) FROM document_facts

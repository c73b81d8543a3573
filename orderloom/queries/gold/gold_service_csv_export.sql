-- uses: dim_dates
WITH fact_as_written AS (
    SELECT * REPLACE (
        if(is_incomplete, 'True', 'False') AS is_incomplete,
        strftime(make_timestamp(epoch_us(processed_at)), '%Y-%m-%d %H:%M:%S') AS processed_at)
    FROM fact_order_lines
), records AS (
    SELECT 'dim_customers' AS table_name, [*COLUMNS(*)] AS fields FROM dim_customers
    UNION ALL SELECT 'dim_products', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_products)
    UNION ALL SELECT 'dim_dates', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_dates)
    UNION ALL SELECT 'fact_order_lines', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_as_written)
)
SELECT table_name, fields[1] AS row_key, array_to_string([
    if(regexp_matches(field, '[;"\r\n]'), '"' || replace(field, '"', '""') || '"', coalesce(field, ''))
    FOR field IN fields], ';') AS csv_record
FROM records

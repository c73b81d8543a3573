-- uses: history_order_lines, dim_customers, dim_products
-- The drift is rounded in whole numbers, because DuckDB divides decimals as doubles.
WITH joined AS (
    SELECT
        l.*, c.customer_id IS NULL OR category IS NULL AS is_incomplete,
        ((unit_price::DECIMAL(28, 4) - list_price) * 10000)::HUGEINT AS excess,
        nullif((list_price::DECIMAL(28, 4) * 10000)::HUGEINT, 0) AS listed
    FROM history_order_lines l
    LEFT JOIN dim_products USING (product_code)
    LEFT JOIN dim_customers c ON c.customer_id = l.customer_id
)
SELECT
    line_id::VARCHAR AS line_id, 'H:' || order_id AS order_key, customer_ref AS order_number, order_date,
    strftime(order_date, '%Y%m%d')::INTEGER AS date_id, customer_id, product_code, description AS line_description,
    quantity, unit_price, amount, 'STORICO' AS validation_status, 'Storico' AS data_origin, is_incomplete,
    ((sign(excess) * sign(listed) * ((2000 * abs(excess) + abs(listed)) // (2 * abs(listed))))::DECIMAL(30, 0) * 0.1)
        ::DECIMAL(24, 1) AS price_drift_pct,
    NULL::TIMESTAMPTZ AS processed_at, 'Storico ERP' AS source_document, 'Storico' AS lineage, 'Pre-Pipeline' AS version
FROM joined

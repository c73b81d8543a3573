-- uses: silver_lines, dim_customers, dim_products
SELECT
    state,
    document_id || '-' || (line_number - 1) AS line_id,
    'D:' || document_id AS order_key,
    coalesce(nullif(body ->> 'riferimento_cliente', ''), 'ORD-' || document_id) AS order_number,
    TRY_CAST(regexp_extract(body ->> 'data_ordine', '^\d{4}-\d\d-\d\d$') AS DATE) AS order_date,
    strftime(order_date, '%Y%m%d')::INTEGER AS date_id,
    reported_customer AS customer_id,
    product_code,
    coalesce(nullif(description_raw, ''), l.description) AS line_description,
    quantity, unit_price, amount,
    report_status AS validation_status,
    'Pipeline Agentica' AS data_origin,
    c.customer_id IS NULL OR category IS NULL AS is_incomplete,
    NULL::DECIMAL(24, 1) AS price_drift_pct,
    TIMESTAMPTZ '2026-01-15 00:00:00+00' AS processed_at,
    coalesce(body ->> 'fonte', file_name) AS source_document,
    'Agent1->Agent2->Agent3' AS lineage,
    '1.2' AS version
FROM silver_lines l
JOIN silver_winners USING (state, document_id)
LEFT JOIN dim_products USING (product_code)
LEFT JOIN dim_customers c ON c.customer_id = reported_customer

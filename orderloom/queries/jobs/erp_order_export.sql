-- uses: routed_requests AS given_requests, request_lines AS given_lines, loop_ends
SELECT
    document_id, line_number, coalesce(nullif(o.customer_ref, ''), 'ORD-' || document_id) AS order_number,
    TRY_CAST(o.order_date_raw AS DATE) AS order_date, o.customer_id, customer_name, master_vat AS vat_number,
    product_code, description, category, quantity, unit, unit_price, amount, 'VALID' AS validation_status,
    TIMESTAMPTZ '2026-01-15 00:00:00+00' AS processed_at, file_name AS source_document,
    'Agent1->Agent2->Agent3->Agent2' AS lineage, '1.0' AS version
FROM loop_ends
JOIN order_versions o USING (document_id, version)
JOIN line_versions USING (document_id, version)
JOIN given_requests USING (document_id)
WHERE final_status = 'VALID'

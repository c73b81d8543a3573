-- uses: routed_requests AS given_requests, request_lines AS given_lines, loop_ends
WITH cells AS (
    SELECT document_id, version, 0 AS line_number, unnest(['customer_name', 'customer_ref', 'order_date']) AS field,
        unnest([customer_raw, customer_ref, order_date_raw]) AS value
    FROM order_versions
    UNION ALL SELECT document_id, 0, 0, 'total', declared_total::VARCHAR FROM given_requests
    UNION ALL SELECT document_id, 1, 0, 'total', final_total::VARCHAR FROM loop_ends
    UNION ALL
    SELECT document_id, version, line_number, unnest(['quantity', 'unit', 'unit_price', 'amount']),
        unnest([quantity::VARCHAR, unit, unit_price::VARCHAR, amount::VARCHAR])
    FROM line_versions
)
SELECT document_id, line_number, field, old.value AS old_value, new.value AS new_value, customer_id, final_status
FROM cells old JOIN cells new USING (document_id, line_number, field) JOIN loop_ends USING (document_id)
WHERE old.version = 0 AND new.version = 1 AND loop_ends.version = 1 AND old.value IS DISTINCT FROM new.value

-- uses: routed_requests AS given_requests, request_lines AS given_lines, loop_ends
SELECT
    'silver_validation' AS table_name, document_id, file_name, status, status AS report_status, customer_id,
    total_lines AS line_count, total AS line_total
FROM loop_steps JOIN given_requests USING (document_id)
WHERE attempt = 0
UNION ALL
SELECT
    'silver_correction', document_id, file_name, if(final_status = 'INVALID', 'MANUAL', 'CORRECTED'), final_status,
    customer_id, total_lines, final_total
FROM loop_ends JOIN given_requests USING (document_id)
WHERE attempts > 0

SELECT document_id, file_name, false AS from_correction, order_json, validation_json, landed_at
FROM silver_validation
WHERE validation_status IN ('VALID', 'WARNING')
UNION ALL
SELECT document_id, file_name, true, corrected_order_json, validation_json, landed_at
FROM silver_correction
WHERE correction_status = 'CORRECTED'

-- uses: silver_winners
SELECT document_id, file_name, from_correction, order_json, validation_json, landed_at
FROM silver_winners
WHERE state = 'now'

-- uses: distinct_documents
SELECT
    document_id,
    if(payload IS NULL, 'failed', 'ok') AS status,
    sha256(payload) AS reply,
    (length(payload) + 3) // 4 AS input_tokens,
    if(payload IS NULL, NULL, 16)::BIGINT AS output_tokens,
    input_tokens + output_tokens AS total_tokens,
    (input_tokens * 0.00000044 + output_tokens * 0.00000176)::DECIMAL(28, 8) AS cost_usd
FROM (
    SELECT document_id, 'data:application/pdf;base64,' || nullif(to_base64(content), '') AS payload
    FROM distinct_documents)

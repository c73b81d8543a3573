-- uses: distinct_documents
SELECT
    sha256(content) AS content_sha256,
    octet_length(content) AS size_bytes,
    first(document_id ORDER BY received_at, document_id) AS first_document_id,
    min(received_at) AS first_received_at,
    max(received_at) AS last_received_at,
    count(*) - 1 AS resend_count
FROM distinct_documents
WHERE octet_length(content) > 0
GROUP BY content

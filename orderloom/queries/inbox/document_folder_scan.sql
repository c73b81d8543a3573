-- uses: distinct_documents
SELECT
    document_id, file_name, octet_length(content) AS size_bytes, sha256(content) AS content_sha256,
    count(*) OVER (PARTITION BY content) AS same_content_count
FROM distinct_documents
WHERE octet_length(content) > 0 AND lower(file_name) LIKE '%.pdf'

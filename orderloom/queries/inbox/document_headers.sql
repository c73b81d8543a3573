-- uses: extract_document_headers, classify_documents
SELECT * EXCLUDE (order_date), order_date::VARCHAR AS order_date_raw, kind AS route
FROM extract_document_headers JOIN classify_documents USING (document_id)

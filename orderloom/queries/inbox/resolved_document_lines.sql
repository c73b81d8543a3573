-- uses: classify_documents, match_products
SELECT l.*, kind, coalesce(p.product_code, m.product_code, 'NON_TROVATO') AS product_code
FROM extract_document_lines l
JOIN classify_documents USING (document_id)
LEFT JOIN dim_products p ON p.product_code = code_raw
LEFT JOIN match_products m USING (description_raw)

SELECT DISTINCT ON (document_id) * FROM inbox_documents

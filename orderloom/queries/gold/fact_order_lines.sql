-- uses: document_facts, history_facts
SELECT * FROM document_facts
UNION ALL
SELECT * FROM history_facts ANTI JOIN document_facts USING (line_id)

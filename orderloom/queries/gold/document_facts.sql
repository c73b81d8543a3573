-- uses: document_facts_by_state
SELECT * EXCLUDE (state) FROM document_facts_by_state WHERE state = 'now'

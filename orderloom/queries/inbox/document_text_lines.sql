-- uses: distinct_documents
SELECT document_id, position, trim(line, ' ') AS text
FROM distinct_documents,
    unnest(split(replace(body_text, chr(13), ''), chr(10))) WITH ORDINALITY AS lines (line, position)

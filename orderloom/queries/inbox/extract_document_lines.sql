-- uses: document_text_lines
WITH items AS (
    SELECT document_id, position, split(text, '|') AS fields
    FROM document_text_lines
    WHERE len(fields) = 5 AND lower(trim(fields[1], ' ')) != 'codice'
    UNION ALL
    SELECT document_id, position, if(
        len(tokens) > 2 AND tokens[2] = 'x', ['', array_to_string(tokens[3:], ' '), tokens[1]], ['', text[3:], ''])
    FROM (SELECT *, split(trim(text[3:], ' '), ' ') AS tokens FROM document_text_lines)
    WHERE len(split(text, '|')) != 5 AND starts_with(text, '- ')
)
SELECT
    document_id,
    row_number() OVER (PARTITION BY document_id ORDER BY position)::INTEGER AS line_number,
    nullif(trim(fields[1], ' '), '') AS code_raw,
    nullif(trim(fields[2], ' '), '') AS description_raw,
    TRY_CAST(replace(regexp_extract(trim(fields[3], ' '), '^\d{1,12}([.,]\d{1,3})?$'), ',', '.') AS DECIMAL(18, 3))
        AS quantity,
    trim(fields[3], ' ') != '' AND quantity IS NULL AS quantity_unclear
FROM items

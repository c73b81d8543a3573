-- The quantities that the notes of `given_requests` state for the `given_lines` that lack one.
WITH hints AS (
    SELECT
        document_id,
        regexp_extract(lower(notes[:position - 1]), '(riga )?([a-z0-9-]*)$', ['marker', 'key']) AS named,
        TRY_CAST(replace(regexp_extract(lower(notes[position:]), '^: quantit[aà] (\d+([.,]\d+)?)', 1), ',', '.')
            AS DECIMAL(18, 3)) AS hinted
    FROM given_requests, unnest(range(1, length(notes) + 1)) AS positions (position)
    WHERE contains(lower(notes), ': quantit') AND notes[position] = ':'
)
SELECT
    l.document_id, line_number,
    count(DISTINCT hinted)::INTEGER AS candidate_count,
    CASE WHEN candidate_count = 1 THEN max(hinted) END AS recovered_quantity
FROM given_lines l
JOIN given_requests USING (document_id)
LEFT JOIN hints h ON h.document_id = l.document_id AND hinted > 0 AND named.key != ''
    AND (named.key = lower(product_code) OR named.marker != '' AND named.key = line_number::VARCHAR)
WHERE route = 'ordine' AND quantity IS NULL
GROUP BY l.document_id, line_number

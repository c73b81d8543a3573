-- uses: document_headers AS given_requests, matched_requests, resolved_document_lines
-- Leaves out the answer, whose wording is free.
WITH asked AS (
    SELECT
        document_id, l.product_code,
        CASE WHEN p.product_code IS NOT NULL THEN array_to_string(
            [coalesce(field, 'N/D') FOR field IN [p.product_code, description, category, unit, list_price::VARCHAR]],
            ' | ') END AS fact,
        count(*) AS lines
    FROM resolved_document_lines l LEFT JOIN dim_products p ON l.product_code = p.product_code
    GROUP BY ALL
)
SELECT
    document_id, customer_id,
    coalesce(sum(lines), 0)::INTEGER AS asked_count,
    coalesce(sum(lines) FILTER (product_code = 'NON_TROVATO'), 0)::INTEGER AS unmatched_count,
    coalesce(string_agg(fact, chr(10) ORDER BY product_code), '') AS facts
FROM matched_requests LEFT JOIN asked USING (document_id)
WHERE route = 'info'
GROUP BY document_id, customer_id

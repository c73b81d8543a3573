-- uses: routed_requests, request_lines
SELECT
    trim(regexp_replace(translate(lower(coalesce(description_raw, '')), 'àèéìòù', 'aeeiou'), '[^a-z0-9]+', ' ', 'g'))
        AS wording,
    count(*) AS line_count,
    count(DISTINCT document_id) FILTER (route = 'ordine') AS order_count,
    count(DISTINCT document_id) FILTER (route = 'quotazione') AS quote_count,
    coalesce(sum(quantity) FILTER (quantity > 0), 0)::DECIMAL(28, 3) AS quantity,
    min(received_at) AS first_seen,
    max(received_at) AS last_seen
FROM routed_requests JOIN request_lines USING (document_id)
WHERE route IN ('ordine', 'quotazione') AND product_code = 'NON_TROVATO'
GROUP BY wording

-- uses: routed_requests AS given_requests, matched_requests
SELECT document_id, customer_raw, customer_id, customer_name, similarity AS confidence
FROM matched_requests
WHERE route = 'ordine'

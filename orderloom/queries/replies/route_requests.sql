-- uses: routed_requests
SELECT document_id, file_name, kind, confidence, route, route = 'umano' AND kind IS DISTINCT FROM 'umano' AS gated
FROM routed_requests

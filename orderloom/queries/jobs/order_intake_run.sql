-- uses: routed_requests AS given_requests, request_lines AS given_lines, destinations
SELECT document_id, file_name, route, customer_id, first_status, final_status, attempts, destination
FROM destinations

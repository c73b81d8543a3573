-- uses: document_headers AS given_requests, price_document_lines AS given_lines, destinations
SELECT document_id, route, customer_id, total_lines AS line_count, first_status, final_status, final_total, destination
FROM destinations
